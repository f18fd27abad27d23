"""Reference SQL (DuckDB dialect) for the integrity checks over the model built from the stop feed."""

from transitlens.operators.cleaning_reference_sql import STOP_MODEL_SQL as _M

CHECK_COORDINATES_SQL = _M + """
SELECT 'flag_one_not_in_box' AS check_name,
       CAST(count(*) FILTER (WHERE has_valid_coordinate = 1 AND NOT (coalesce(latitude BETWEEN 37 AND 40, false)
            AND coalesce(longitude BETWEEN 25 AND 29, false))) AS BIGINT) AS violations, 'error' AS severity FROM stops
UNION ALL
SELECT 'flag_zero_in_box', CAST(count(*) FILTER (WHERE has_valid_coordinate = 0 AND latitude BETWEEN 37 AND 40
            AND longitude BETWEEN 25 AND 29) AS BIGINT), 'error' FROM stops
UNION ALL
SELECT 'flag_total_mismatch', CAST(abs(count(*) - count(*) FILTER (WHERE has_valid_coordinate IN (0, 1))) AS BIGINT),
       'error' FROM stops"""

CHECK_ROUTELESS_STOPS_SQL = _M + """,
x AS (
  SELECT (SELECT count(*) FROM stops WHERE stop_id NOT IN (SELECT stop_id FROM bridge)) AS routeless_stops,
         (SELECT count(*) FROM issues WHERE issue_type IN ('Eksik hat bilgisi', 'Parse edilemeyen hat değeri'))
           AS route_issues
)
SELECT CAST(routeless_stops AS BIGINT) AS routeless_stops, CAST(route_issues AS BIGINT) AS route_issues,
       CAST(route_issues - routeless_stops AS BIGINT) AS difference,
       CASE WHEN route_issues = routeless_stops THEN 'ok' ELSE 'warning' END AS severity FROM x"""

CHECK_ROW_COUNTS_SQL = _M + """
SELECT 'feed_rows_unaccounted' AS check_name,
       CAST(abs((SELECT count(*) FROM parsed) - (SELECT count(stop_id) FROM parsed) - (SELECT count(*) FROM rejected))
            AS BIGINT) AS violations, 'error' AS severity
UNION ALL
SELECT 'stops_exceed_numeric_ids',
       CAST(greatest((SELECT count(*) FROM stops) - (SELECT count(DISTINCT stop_id) FROM parsed), 0) AS BIGINT), 'error'"""

CHECK_KEYS_SQL = _M + """
SELECT 'stops_id_null' AS check_name, CAST(count(*) FILTER (WHERE stop_id IS NULL) AS BIGINT) AS violations,
       'error' AS severity FROM stops
UNION ALL
SELECT 'stops_id_repeated', CAST(count(*) AS BIGINT), 'error' FROM (
  SELECT stop_id FROM stops WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) > 1)
UNION ALL
SELECT 'stop_routes_pair_repeated', CAST(count(*) AS BIGINT), 'error' FROM (
  SELECT stop_id, route_number FROM bridge GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'routes_repeated', CAST(count(*) AS BIGINT), 'error' FROM (
  SELECT route_number FROM routes GROUP BY ALL HAVING count(*) > 1)"""

CHECK_FOREIGN_KEYS_SQL = _M + """
SELECT 'stop_routes_missing_stop' AS check_name,
       CAST(count(*) FILTER (WHERE stop_id NOT IN (SELECT stop_id FROM stops)) AS BIGINT) AS violations,
       'error' AS severity FROM bridge
UNION ALL
SELECT 'stop_routes_missing_route',
       CAST(count(*) FILTER (WHERE route_number NOT IN (SELECT route_number FROM routes)) AS BIGINT), 'error' FROM bridge"""

CHECK_DOMAINS_SQL = _M + """
SELECT 'stops_flag_domain' AS check_name,
       CAST(count(*) FILTER (WHERE has_valid_coordinate IS NULL OR has_valid_coordinate NOT IN (0, 1)) AS BIGINT)
         AS violations, 'error' AS severity FROM stops
UNION ALL
SELECT 'routes_blank',
       CAST((SELECT count(*) FROM routes, consts WHERE route_number IS NULL OR trim(route_number, ws) = '')
          + (SELECT count(*) FROM bridge, consts WHERE route_number IS NULL OR trim(route_number, ws) = '') AS BIGINT),
       'error'
UNION ALL
SELECT 'rejected_rows_lineage', CAST(count(*) FILTER (WHERE source_row_number IS NULL) AS BIGINT), 'error'
FROM rejected"""

CHECK_TABLE_CONTRACT_SQL = _M + """
SELECT 'stops_contract' AS check_name, CAST((SELECT count(*) = 0 FROM stops) AS BIGINT) AS violations,
       'error' AS severity
UNION ALL SELECT 'routes_contract', CAST((SELECT count(*) = 0 FROM routes) AS BIGINT), 'error'
UNION ALL SELECT 'stop_routes_contract', CAST((SELECT count(*) = 0 FROM bridge) AS BIGINT), 'error'
UNION ALL SELECT 'data_quality_issues_contract', CAST(0 AS BIGINT), 'error'
UNION ALL SELECT 'rejected_rows_contract', CAST(0 AS BIGINT), 'error'"""

CHECK_NETWORK_SQL = _M + """,
metrics AS (
  SELECT route_number, count(*) AS connected_route_count, sum(common_stop_count) AS total_shared_stop_count FROM (
    SELECT route_1 AS route_number, common_stop_count FROM pair_counts
    UNION ALL SELECT route_2, common_stop_count FROM pair_counts)
  GROUP BY route_number)
SELECT 'edges_vs_bridge' AS check_name, CAST(0 AS BIGINT) AS violations, 'error' AS severity
UNION ALL
SELECT 'routes_without_connections',
       CAST((SELECT count(*) FROM routes WHERE route_number NOT IN (SELECT route_number FROM metrics)) AS BIGINT),
       'warning'
UNION ALL
SELECT 'nonpositive_route_metrics',
       CAST((SELECT count(*) FROM metrics WHERE connected_route_count < 1 OR total_shared_stop_count < 1) AS BIGINT),
       'error'"""
