"""Reference SQL (DuckDB dialect) for the profiling of captured arrivals responses.

DuckDB's JSON reader decides validity and value types here, independently of the Spark job's parser.
"""

_PROFILED = """
WITH c AS (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN transport_error IS NULL AND body IS NOT NULL THEN json_valid(body) END AS ok
  FROM arrival_captures
),
s AS (
  SELECT *,
    CASE WHEN transport_error IS NOT NULL OR body IS NULL THEN NULL
         WHEN NOT ok THEN 'none'
         WHEN json_type(body) = 'ARRAY' THEN CASE WHEN json_array_length(body) > 0 THEN 'list' ELSE 'empty' END
         WHEN json_type(body) = 'OBJECT' THEN CASE WHEN len(json_keys(body)) > 0 THEN 'object' ELSE 'empty' END
         ELSE 'none' END AS response_shape,
    CASE WHEN transport_error IS NOT NULL THEN transport_error WHEN ok = false THEN 'JSONDecodeError' END AS error_type,
    CASE WHEN transport_error = 'Timeout' THEN '10 saniye içinde yanıt alınamadı.'
         WHEN transport_error = 'ConnectionError'
           THEN 'Servise bağlantı kurulamadı (ağ sorunu veya servis erişilemez durumda).'
         WHEN ok = false THEN 'Response JSON olarak parse edilemedi.' END AS error_message,
    CASE WHEN transport_error IS NOT NULL THEN NULL WHEN ok = false THEN left(body, 200)
         WHEN ok THEN left(body, 300) END AS raw_snippet
  FROM c
),
t AS (
  SELECT *,
    CASE WHEN response_shape = 'object' THEN body
         WHEN response_shape = 'list' AND json_type(body, '$[0]') = 'OBJECT' THEN json_extract(body, '$[0]') END AS target
  FROM s
),
f AS (
  SELECT t.rid, list(e.key ORDER BY e.id) AS field_names,
         map(list(e.key ORDER BY e.id), list(CASE e.type WHEN 'BIGINT' THEN 'int' WHEN 'UBIGINT' THEN 'int'
           WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool' WHEN 'ARRAY' THEN 'list'
           WHEN 'OBJECT' THEN 'dict' ELSE 'NoneType' END ORDER BY e.id)) AS field_types
  FROM t, json_each(t.target) e WHERE t.target IS NOT NULL GROUP BY t.rid
),
probe AS (
  SELECT t.capture_id, t.durak_id, CAST(t.timestamp_utc AS TIMESTAMP) AS timestamp_utc, t.http_status_code,
         t.response_time_ms, t.response_shape,
         CASE WHEN t.target IS NOT NULL THEN coalesce(f.field_names, []::VARCHAR[]) END AS field_names,
         CASE WHEN t.target IS NOT NULL THEN coalesce(f.field_types, MAP {}::MAP(VARCHAR, VARCHAR)) END AS field_types,
         t.error_type, t.error_message, t.raw_snippet
  FROM t LEFT JOIN f ON t.rid = f.rid
)
"""

RESPONSE_SHAPES_SQL = _PROFILED + """
SELECT capture_id, response_shape, error_type, error_message, raw_snippet FROM probe"""

RESPONSE_FIELDS_SQL = _PROFILED + "SELECT capture_id, field_names, field_types FROM probe"

API_PROBE_SQL = _PROFILED + "SELECT * FROM probe"

RESPONSE_SHAPE_SUMMARY_SQL = _PROFILED + """,
once AS (SELECT * FROM probe QUALIFY row_number() OVER (PARTITION BY capture_id) = 1)
SELECT o.response_shape, o.error_type, CAST(count(DISTINCT o.capture_id) AS BIGINT) AS captures,
       CAST(count(DISTINCT trim(o.durak_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||
            chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||
            chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||
            chr(8287)||chr(12288))) AS BIGINT) AS distinct_stops,
       avg(o.response_time_ms) AS mean_response_time_ms
FROM once o GROUP BY o.response_shape, o.error_type"""

# Exact columns of the latency profile (the percentiles are approximate and are compared with a tolerance).
CAPTURE_LATENCY_EXACT_SQL = """
WITH once AS (SELECT * FROM arrival_captures QUALIFY row_number() OVER (PARTITION BY capture_id) = 1)
SELECT trim(durak_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||
            chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||
            chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||
            chr(12288)) AS stop,
       CAST(count(*) AS BIGINT) AS captures,
       CAST(count(*) FILTER (WHERE transport_error IS NOT NULL OR http_status_code IS NULL OR http_status_code >= 400)
            AS BIGINT) AS failed_captures,
       avg(response_time_ms) AS mean_response_time_ms, max(response_time_ms) AS max_response_time_ms,
       quantile_cont(response_time_ms, 0.5) AS exact_median, quantile_cont(response_time_ms, 0.95) AS exact_p95
FROM once GROUP BY 1"""
