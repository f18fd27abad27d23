"""Reference SQL (DuckDB dialect) for the cleaning rules, used by the tests to check the Spark jobs.

STOP_MODEL_SQL is a WITH-chain over a `stop_feed` view that defines `parsed`, `stops`, `bridge`, `routes`,
`issues` and `rejected`; each query constant appends its final SELECT. It is written independently of the
Spark code (floating-point ID parsing, list lambdas, a global ROW_NUMBER) so the two can disagree.
"""

_NA = "('NA','N/A','n/a','NULL','null','None','NaN','nan','-NaN','-nan','<NA>','#N/A','#N/A N/A','#NA'," \
      "'1.#IND','-1.#IND','1.#QNAN','-1.#QNAN')"
_WS = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||" \
      "chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||" \
      "chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"


def _nullcell(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN {_NA} THEN NULL ELSE {c} END"


def _coord(c: str, lo: int, hi: int) -> str:
    digits = f"regexp_replace(trim({c}, ws), '[^0-9]', '', 'g')"
    val = (f"(CASE WHEN length({digits}) >= 3 THEN (CASE WHEN starts_with(trim({c}, ws), '-') THEN -1 ELSE 1 END)"
           f" * CAST(substr({digits}, 1, 2) || '.' || substr({digits}, 3) AS DOUBLE) END)")
    return f"(CASE WHEN {val} BETWEEN {lo} AND {hi} THEN {val} END)"


STOP_MODEL_SQL = f"""
WITH consts AS (SELECT {_WS} AS ws),
raw AS (
  SELECT source_row_number,
         {_nullcell('durak_id')} AS raw_id, {_nullcell('durak_adi')} AS raw_name,
         {_nullcell('enlem')} AS raw_lat, {_nullcell('boylam')} AS raw_lon,
         {_nullcell('duraktan_gecen_hatlar')} AS raw_routes, ws
  FROM stop_feed, consts
),
p1 AS (
  SELECT *, trim(raw_id, ws) AS tid, trim(raw_name, ws) AS name,
         coalesce(list_filter(list_transform(string_split(trim(raw_routes, ws), '-'), lambda x: trim(x, ws)), lambda x: x <> ''), []::VARCHAR[]) AS toks
  FROM raw
),
p2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(tid, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND TRY_CAST(tid AS DOUBLE) = floor(TRY_CAST(tid AS DOUBLE))
          AND abs(TRY_CAST(tid AS DOUBLE)) < 9.2e18
         THEN CAST(TRY_CAST(tid AS DOUBLE) AS BIGINT) END AS stop_id,
    {_coord('raw_lat', 37, 40)} AS latitude,
    {_coord('raw_lon', 25, 29)} AS longitude,
    list_filter(list_filter(toks, lambda x: regexp_full_match(x, '[0-9]+')), lambda x, i: list_position(list_filter(toks, lambda y: regexp_full_match(y, '[0-9]+')), x) = i) AS valid_routes,
    list_filter(list_filter(toks, lambda x: NOT regexp_full_match(x, '[0-9]+')), lambda x, i: list_position(list_filter(toks, lambda y: NOT regexp_full_match(y, '[0-9]+')), x) = i) AS invalid_routes,
    (raw_id IS NULL OR trim(raw_id, ws) = '') AS id_blank,
    (raw_name IS NULL OR trim(raw_name, ws) = '') AS name_blank,
    (raw_lat IS NULL OR trim(raw_lat, ws) = '') AS lat_blank,
    (raw_lon IS NULL OR trim(raw_lon, ws) = '') AS lon_blank,
    (raw_routes IS NULL OR trim(raw_routes, ws) = '') AS routes_blank
  FROM p1
),
parsed AS (
  SELECT *, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END AS has_valid_coordinate
  FROM p2
),
stops AS (
  SELECT stop_id, coalesce(nullif(name, ''), 'Bilinmeyen Durak') AS stop_name, latitude, longitude,
         CAST(has_valid_coordinate AS INTEGER) AS has_valid_coordinate
  FROM (SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY source_row_number) AS rn
        FROM parsed WHERE stop_id IS NOT NULL) WHERE rn = 1
),
bridge AS (
  SELECT DISTINCT stop_id, route_number FROM (
    SELECT stop_id, unnest(valid_routes) AS route_number FROM parsed WHERE stop_id IS NOT NULL)
),
routes AS (SELECT DISTINCT route_number FROM bridge),
rejected AS (
  SELECT source_row_number, raw_id AS DURAK_ID, name AS DURAK_ADI, raw_lat AS ENLEM, raw_lon AS BOYLAM,
         raw_routes AS DURAKTAN_GECEN_HATLAR,
         CASE WHEN id_blank THEN 'Durak ID alanı eksiktir.'
              ELSE 'Durak ID değeri sayısal tipe dönüştürülememiştir.' END AS rejection_reason
  FROM parsed WHERE stop_id IS NULL
),
issue_rows AS (
  SELECT 1 AS grp, 1 AS rule, source_row_number, stop_id, 'Eksik veya geçersiz durak ID' AS issue_type,
         'DURAK_ID' AS field_name, raw_id AS raw_value,
         CASE WHEN id_blank THEN 'Durak ID alanı eksiktir.'
              ELSE 'Durak ID değeri sayısal tipe dönüştürülememiştir.' END AS description
  FROM parsed WHERE stop_id IS NULL
  UNION ALL
  SELECT 2, 1, source_row_number, stop_id, 'Eksik durak adı', 'DURAK_ADI', name, 'Durak adı alanı eksiktir.'
  FROM parsed WHERE name_blank
  UNION ALL
  SELECT 3, 1, source_row_number, stop_id, 'Eksik enlem', 'ENLEM', raw_lat, 'Enlem bilgisi eksiktir.'
  FROM parsed WHERE lat_blank
  UNION ALL
  SELECT 3, 2, source_row_number, stop_id, 'Eksik boylam', 'BOYLAM', raw_lon, 'Boylam bilgisi eksiktir.'
  FROM parsed WHERE lon_blank
  UNION ALL
  SELECT 3, 3, source_row_number, stop_id, 'Geçersiz koordinat', 'ENLEM', raw_lat,
         'Enlem değeri sayısal olarak dönüştürülememiş veya İzmir için makul aralığın dışında kalmıştır.'
  FROM parsed WHERE NOT lat_blank AND latitude IS NULL
  UNION ALL
  SELECT 3, 4, source_row_number, stop_id, 'Geçersiz koordinat', 'BOYLAM', raw_lon,
         'Boylam değeri sayısal olarak dönüştürülememiş veya İzmir için makul aralığın dışında kalmıştır.'
  FROM parsed WHERE NOT lon_blank AND longitude IS NULL
  UNION ALL
  SELECT 4, 0, source_row_number, stop_id, 'Eksik hat bilgisi', 'DURAKTAN_GECEN_HATLAR', raw_routes,
         'Bu durak için herhangi bir hat bilgisi bulunmamaktadır.'
  FROM parsed WHERE routes_blank
  UNION ALL
  SELECT 4, pos, source_row_number, stop_id, 'Parse edilemeyen hat değeri', 'DURAKTAN_GECEN_HATLAR', tok,
         'Hat değeri beklenen sayısal formata dönüştürülememiştir.'
  FROM (SELECT source_row_number, stop_id, unnest(invalid_routes) AS tok,
               generate_subscripts(invalid_routes, 1) AS pos FROM parsed WHERE len(invalid_routes) > 0)
),
issues AS (
  SELECT CAST(row_number() OVER (ORDER BY grp, source_row_number, rule) AS BIGINT) AS id, issue_type, stop_id,
         field_name, raw_value, description, source_row_number
  FROM issue_rows
),
route_counts AS (
  SELECT s.stop_id, s.stop_name, CAST(count(b.route_number) AS BIGINT) AS route_count
  FROM stops s LEFT JOIN bridge b ON s.stop_id = b.stop_id GROUP BY s.stop_id, s.stop_name
),
pairs AS (
  SELECT a.stop_id, a.route_number AS route_1, b.route_number AS route_2
  FROM bridge a JOIN bridge b ON a.stop_id = b.stop_id AND a.route_number < b.route_number
),
pair_counts AS (
  SELECT route_1, route_2, CAST(count(*) AS BIGINT) AS common_stop_count FROM pairs GROUP BY route_1, route_2
)
"""

PARSE_STOP_IDS_SQL = STOP_MODEL_SQL + "SELECT source_row_number, raw_id, stop_id FROM parsed"
REPAIR_COORDINATES_SQL = STOP_MODEL_SQL + (
    "SELECT source_row_number, latitude, longitude, CAST(has_valid_coordinate AS INTEGER) AS has_valid_coordinate "
    "FROM parsed")
PARSE_ROUTE_LISTS_SQL = STOP_MODEL_SQL + "SELECT source_row_number, valid_routes, invalid_routes FROM parsed"
REJECTED_ROWS_SQL = STOP_MODEL_SQL + "SELECT * FROM rejected"
CLEAN_STOPS_SQL = STOP_MODEL_SQL + "SELECT * FROM stops"
STOP_ROUTES_SQL = STOP_MODEL_SQL + "SELECT * FROM bridge"
ROUTES_SQL = STOP_MODEL_SQL + "SELECT * FROM routes"
DATA_QUALITY_ISSUES_SQL = STOP_MODEL_SQL + "SELECT * FROM issues"
COUNT_FEED_RECORDS_SQL = STOP_MODEL_SQL + """
SELECT CAST(count(*) AS BIGINT) AS raw_record_count FROM stop_feed, consts
WHERE coalesce(trim(durak_id, ws), '') <> '' OR coalesce(trim(durak_adi, ws), '') <> ''
   OR coalesce(trim(enlem, ws), '') <> '' OR coalesce(trim(boylam, ws), '') <> ''
   OR coalesce(trim(duraktan_gecen_hatlar, ws), '') <> ''
"""
MODEL_COUNTS_SQL = STOP_MODEL_SQL + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM stop_feed, consts
        WHERE coalesce(trim(durak_id, ws), '') <> '' OR coalesce(trim(durak_adi, ws), '') <> ''
           OR coalesce(trim(enlem, ws), '') <> '' OR coalesce(trim(boylam, ws), '') <> ''
           OR coalesce(trim(duraktan_gecen_hatlar, ws), '') <> '') AS raw_record_count,
       (SELECT CAST(count(*) AS BIGINT) FROM stops) AS clean_stop_count,
       (SELECT CAST(count(*) AS BIGINT) FROM rejected) AS rejected_record_count,
       (SELECT CAST(count(*) AS BIGINT) FROM routes) AS unique_route_count,
       (SELECT CAST(count(*) AS BIGINT) FROM bridge) AS stop_route_relation_count,
       (SELECT CAST(count(*) AS BIGINT) FROM issues) AS data_quality_issue_count,
       (SELECT CAST(count(*) AS BIGINT) FROM stops WHERE has_valid_coordinate = 1) AS valid_coordinate_count,
       (SELECT CAST(count(*) AS BIGINT) FROM stops WHERE has_valid_coordinate = 0) AS invalid_coordinate_count
"""
