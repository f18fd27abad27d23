"""Reference SQL (DuckDB dialect) for what the batch jobs return: the row counts of what they write."""

from transitlens.operators.cleaning_reference_sql import MODEL_COUNTS_SQL, STOP_MODEL_SQL as _M
from transitlens.operators.graph_reference_sql import NETWORK_SUMMARY_SQL
from transitlens.operators.reports_reference_sql import ROUTE_NETWORK_SUMMARY_SQL

CLEAN_FEED_SQL = _M + """
SELECT 'stops' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stops
UNION ALL SELECT 'stop_routes', CAST(count(*) AS BIGINT) FROM bridge
UNION ALL SELECT 'data_quality_issues', CAST(count(*) AS BIGINT) FROM issues
UNION ALL SELECT 'rejected_rows', CAST(count(*) AS BIGINT) FROM rejected"""

LOAD_MODEL_TABLES_SQL = _M + """
SELECT 'stops' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stops
UNION ALL SELECT 'routes', CAST(count(*) AS BIGINT) FROM routes
UNION ALL SELECT 'stop_routes', CAST(count(*) AS BIGINT) FROM bridge
UNION ALL SELECT 'data_quality_issues', CAST(count(*) AS BIGINT) FROM issues"""

NAMED_REPORTS_SQL = _M + """
SELECT report_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'total_stops' AS report_name, 1 AS row_count
  UNION ALL SELECT 'valid_coordinate_stops', 1
  UNION ALL SELECT 'invalid_coordinate_stops', 1
  UNION ALL SELECT 'stops_without_routes', 1
  UNION ALL SELECT 'total_unique_routes', 1
  UNION ALL SELECT 'total_stop_route_relations', 1
  UNION ALL SELECT 'total_quality_issues', 1
  UNION ALL SELECT 'single_route_stop_count', 1
  UNION ALL SELECT 'top_10_routes', least((SELECT count(*) FROM routes), 10)
  UNION ALL SELECT 'top_10_stops', least((SELECT count(*) FROM route_counts WHERE route_count >= 1), 10)
  UNION ALL SELECT 'duplicate_stop_names',
            (SELECT count(*) FROM (SELECT stop_name FROM stops GROUP BY stop_name HAVING count(*) > 1))
  UNION ALL SELECT 'route_stop_counts', (SELECT count(*) FROM routes)
  UNION ALL SELECT 'stops_with_more_than_five_routes', (SELECT count(*) FROM route_counts WHERE route_count > 5)
  UNION ALL SELECT 'data_quality_summary', (SELECT count(DISTINCT issue_type) FROM issues))"""

ADVANCED_VIEWS_SQL = _M + """
SELECT view_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'vw_stop_route_counts' AS view_name, (SELECT count(*) FROM stops) AS row_count
  UNION ALL SELECT 'vw_route_stop_counts', (SELECT count(*) FROM routes)
  UNION ALL SELECT 'vw_transfer_stops', (SELECT count(*) FROM route_counts WHERE route_count >= 2)
  UNION ALL SELECT 'vw_top_transfer_stops', (SELECT count(*) FROM route_counts WHERE route_count >= 1)
  UNION ALL SELECT 'vw_route_pairs_by_stop', (SELECT count(*) FROM pairs)
  UNION ALL SELECT 'vw_route_pair_common_stop_counts', (SELECT count(*) FROM pair_counts)
  UNION ALL SELECT 'vw_top_route_pairs', (SELECT count(*) FROM pair_counts)
  UNION ALL SELECT 'vw_stops_without_routes', (SELECT count(*) FROM route_counts WHERE route_count = 0)
  UNION ALL SELECT 'vw_invalid_coordinate_stops', (SELECT count(*) FROM stops WHERE has_valid_coordinate = 0)
  UNION ALL SELECT 'vw_duplicate_stop_names', (SELECT count(*) FROM stops WHERE stop_name IN (
            SELECT stop_name FROM stops GROUP BY stop_name HAVING count(*) > 1)))"""

ROUTE_NETWORK_JOB_SQL = ROUTE_NETWORK_SUMMARY_SQL

BIPARTITE_NETWORK_JOB_SQL = NETWORK_SUMMARY_SQL

_COUNTS_SELECT = MODEL_COUNTS_SQL[len(_M):]
END_TO_END_REFRESH_SQL = _M + "SELECT 'success' AS run_status, * FROM (" + _COUNTS_SELECT + ")"
