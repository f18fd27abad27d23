"""Reference SQL (DuckDB dialect) for the reports, lookups and graph reports, over STOP_MODEL_SQL.

Numeric route order is written as CAST(route AS HUGEINT), then text; text order is DuckDB's default
byte order. Used by the tests to check the Spark operators.
"""

from transitlens.operators.cleaning_reference_sql import STOP_MODEL_SQL as _M

KPIS_SQL = _M + """
SELECT (SELECT count(*) FROM stops) AS total_stops, (SELECT count(*) FROM routes) AS total_routes,
       (SELECT count(*) FROM stops WHERE has_valid_coordinate = 1) AS valid_coordinate_stops,
       (SELECT count(*) FROM stops WHERE stop_id NOT IN (SELECT stop_id FROM bridge)) AS stops_without_routes,
       (SELECT count(*) FROM issues) AS total_quality_issues"""
STOP_ROUTE_COUNTS_SQL = _M + "SELECT * FROM route_counts"
ROUTE_STOP_COUNTS_SQL = _M + """
SELECT route_number, count(*) AS stop_count FROM bridge GROUP BY route_number
ORDER BY stop_count DESC, CAST(route_number AS HUGEINT), route_number"""
TRANSFER_STOPS_SQL = _M + "SELECT * FROM route_counts WHERE route_count >= 2"
STOPS_WITH_MORE_THAN_FIVE_ROUTES_SQL = _M + """
SELECT * FROM route_counts WHERE route_count > 5 ORDER BY route_count DESC, stop_name, stop_id"""
SINGLE_ROUTE_STOP_COUNT_SQL = _M + """
SELECT count(*) FILTER (WHERE route_count = 1) AS single_route_stop_count FROM route_counts"""
DUPLICATE_STOP_NAMES_SQL = _M + """
SELECT stop_name, count(*) AS stop_count FROM stops GROUP BY stop_name HAVING count(*) > 1
ORDER BY stop_count DESC, stop_name"""
DUPLICATE_NAME_STOPS_SQL = _M + """
SELECT stop_id, stop_name, latitude, longitude FROM stops
WHERE stop_name IN (SELECT stop_name FROM stops GROUP BY stop_name HAVING count(*) > 1)"""
STOPS_WITHOUT_ROUTES_LIST_SQL = _M + """
SELECT s.stop_id, s.stop_name, s.latitude, s.longitude FROM stops s LEFT JOIN bridge b ON s.stop_id = b.stop_id
WHERE b.stop_id IS NULL"""
DATA_QUALITY_SUMMARY_SQL = _M + """
SELECT issue_type, count(*) AS issue_count FROM issues GROUP BY issue_type ORDER BY issue_count DESC, issue_type"""
QUALITY_ISSUE_TYPES_SQL = _M + """
SELECT DISTINCT issue_type FROM issues WHERE issue_type IS NOT NULL ORDER BY issue_type"""
ROUTE_PAIRS_BY_STOP_SQL = _M + """
SELECT p.stop_id, s.stop_name, p.route_1, p.route_2 FROM pairs p JOIN stops s ON p.stop_id = s.stop_id"""
ROUTE_PAIR_COMMON_STOP_COUNTS_SQL = _M + "SELECT * FROM pair_counts"
RANKED_TRANSFER_STOPS_SQL = _M + """
SELECT stop_id, stop_name, route_count, dense_rank() OVER (ORDER BY route_count DESC) AS transfer_rank
FROM route_counts WHERE route_count >= 1"""
RANKED_ROUTE_PAIRS_SQL = _M + """
SELECT route_1, route_2, common_stop_count, dense_rank() OVER (ORDER BY common_stop_count DESC) AS common_stop_rank
FROM pair_counts"""
TOP_10_ROUTES_SQL = _M + """
SELECT route_number, count(*) AS stop_count FROM bridge GROUP BY route_number
ORDER BY stop_count DESC, CAST(route_number AS HUGEINT), route_number LIMIT 10"""
TOP_10_STOPS_SQL = _M + """
SELECT * FROM route_counts WHERE route_count >= 1 ORDER BY route_count DESC, stop_name, stop_id LIMIT 10"""
ROUTE_OPTIONS_SQL = _M + "SELECT route_number FROM routes ORDER BY CAST(route_number AS HUGEINT), route_number"
_HUBS = """
SELECT s.stop_id, s.stop_name, s.latitude, s.longitude, s.has_valid_coordinate, count(*) AS route_count,
       string_agg(b.route_number, ', ' ORDER BY CAST(b.route_number AS HUGEINT), b.route_number) AS route_list
FROM stops s JOIN bridge b ON s.stop_id = b.stop_id
GROUP BY s.stop_id, s.stop_name, s.latitude, s.longitude, s.has_valid_coordinate HAVING count(*) >= 2"""
TRANSFER_HUBS_SQL = _M + f"SELECT * FROM ({_HUBS}) ORDER BY route_count DESC, stop_name, stop_id LIMIT 100"
SEARCH_HUBS_BY_NAME_SQL = _M + f"""
SELECT * FROM ({_HUBS}) WHERE lower(stop_name) LIKE '%aktarma%' ORDER BY route_count DESC, stop_name, stop_id LIMIT 100"""
SEARCH_HUBS_BY_ID_SQL = _M + f"""
SELECT * FROM ({_HUBS}) WHERE CAST(stop_id AS VARCHAR) LIKE '%1000%' ORDER BY route_count DESC, stop_name, stop_id LIMIT 100"""
TOP_TRANSFER_HUBS_SQL = _M + """
SELECT s.stop_id, s.stop_name, count(*) AS route_count, string_agg(b.route_number, ', ' ORDER BY b.route_number) AS connected_routes
FROM stops s JOIN bridge b ON s.stop_id = b.stop_id GROUP BY s.stop_id, s.stop_name HAVING count(*) >= 2
ORDER BY route_count DESC, stop_id"""
TOP_HUBS_SQL = _M + """
SELECT stop_id, stop_name, route_count, stop_name || ' (' || CAST(stop_id AS VARCHAR) || ')' AS label
FROM route_counts WHERE route_count >= 2 ORDER BY route_count DESC, stop_id LIMIT 10"""
ROUTE_CONNECTIONS_SQL = _M + """
SELECT route_1, route_2, common_stop_count AS shared_stop_count FROM pair_counts
ORDER BY shared_stop_count DESC, route_1, route_2"""
TOP_ROUTE_PAIRS_SQL = _M + """
SELECT route_1, route_2, common_stop_count AS shared_stop_count, route_1 || ' - ' || route_2 AS route_pair
FROM pair_counts ORDER BY shared_stop_count DESC, route_1, route_2 LIMIT 10"""
STOP_DEGREE_DISTRIBUTION_SQL = _M + """
SELECT route_count, count(*) AS stop_count FROM route_counts GROUP BY route_count ORDER BY route_count"""
INVALID_COORDINATE_LIST_SQL = _M + "SELECT * FROM stops WHERE has_valid_coordinate = 0 ORDER BY stop_id"
UNLOCATABLE_STOPS_SQL = _M + """
SELECT * FROM stops WHERE has_valid_coordinate = 0 OR latitude IS NULL OR longitude IS NULL ORDER BY stop_id"""
MAPPABLE_STOPS_SQL = _M + """
SELECT stop_id, stop_name, latitude AS lat, longitude AS lon FROM stops
WHERE has_valid_coordinate = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL"""
STOP_DETAIL_SQL = _M + "SELECT * FROM stops WHERE stop_id = 10007"
ROUTES_FOR_STOP_SQL = _M + """
SELECT route_number FROM bridge WHERE stop_id = 10007 ORDER BY CAST(route_number AS HUGEINT), route_number"""
STOPS_FOR_ROUTE_SQL = _M + """
SELECT * FROM stops WHERE stop_id IN (SELECT stop_id FROM bridge WHERE route_number = '2') ORDER BY stop_name, stop_id"""
ROUTE_STOP_MAP_SQL = _M + """
SELECT stop_id, stop_name, latitude AS lat, longitude AS lon FROM stops
WHERE stop_id IN (SELECT stop_id FROM bridge WHERE route_number = '1')
  AND has_valid_coordinate = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL"""
COMMON_STOPS_SQL = _M + """
SELECT * FROM stops WHERE stop_id IN (SELECT stop_id FROM bridge WHERE route_number = '1')
  AND stop_id IN (SELECT stop_id FROM bridge WHERE route_number = '2') ORDER BY stop_name, stop_id"""
SHARED_ROUTES_FOR_ROUTE_SQL = _M + """
SELECT b2.route_number AS other_route, count(*) AS shared_stop_count
FROM bridge b1 JOIN bridge b2 ON b1.stop_id = b2.stop_id AND b1.route_number = '2' AND b2.route_number <> '2'
GROUP BY b2.route_number ORDER BY shared_stop_count DESC, CAST(other_route AS HUGEINT), other_route"""
QUALITY_ISSUES_BY_TYPE_SQL = _M + """
SELECT * FROM issues WHERE issue_type = 'Geçersiz koordinat' ORDER BY issue_type, id"""
REJECTED_ROW_ISSUES_SQL = _M + """
SELECT * FROM issues WHERE stop_id IS NULL OR lower(issue_type) LIKE '%geçersiz durak id%'
   OR lower(issue_type) LIKE '%eksik%durak id%' ORDER BY id"""
BIPARTITE_NODES_SQL = _M + """
SELECT 'stop_' || CAST(stop_id AS VARCHAR) AS node_id, 'stop' AS node_type, 0 AS bipartite, stop_id, stop_name,
       CAST(NULL AS VARCHAR) AS route_number FROM stops
UNION ALL
SELECT 'route_' || route_number, 'route', 1, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), route_number FROM routes"""
BIPARTITE_EDGES_SQL = _M + """
SELECT 'stop_' || CAST(stop_id AS VARCHAR) AS stop_node, 'route_' || route_number AS route_node, stop_id, route_number
FROM bridge"""
NETWORK_TOP_ROUTES_SQL = _M + """
SELECT route_number, count(*) AS stop_count FROM bridge GROUP BY route_number ORDER BY stop_count DESC, route_number"""
ISOLATED_STOPS_SQL = _M + """
SELECT stop_id, stop_name, CAST(0 AS BIGINT) AS route_count FROM stops
WHERE stop_id NOT IN (SELECT stop_id FROM bridge) ORDER BY stop_id"""
ROUTE_METRICS_SQL = _M + """
SELECT route_number, count(*) AS connected_route_count, CAST(sum(common_stop_count) AS BIGINT) AS total_shared_stop_count FROM (
  SELECT route_1 AS route_number, common_stop_count FROM pair_counts
  UNION ALL SELECT route_2, common_stop_count FROM pair_counts)
GROUP BY route_number ORDER BY connected_route_count DESC, total_shared_stop_count DESC, route_number"""
ROUTE_NETWORK_SUMMARY_SQL = _M + """,
metrics AS (
  SELECT route_number, count(*) AS connected_route_count, CAST(sum(common_stop_count) AS BIGINT) AS total_shared_stop_count FROM (
    SELECT route_1 AS route_number, common_stop_count FROM pair_counts
    UNION ALL SELECT route_2, common_stop_count FROM pair_counts)
  GROUP BY route_number)
SELECT (SELECT count(*) FROM metrics) AS route_count, (SELECT count(*) FROM pair_counts) AS connection_count,
       (SELECT CAST(route_number AS BIGINT) FROM metrics
        ORDER BY connected_route_count DESC, total_shared_stop_count DESC, route_number LIMIT 1) AS max_connected_route,
       (SELECT connected_route_count FROM metrics
        ORDER BY connected_route_count DESC, total_shared_stop_count DESC, route_number LIMIT 1) AS max_connection_degree"""

TOTAL_STOPS_SQL = _M + "SELECT CAST(count(*) AS BIGINT) AS total_stops FROM stops"
VALID_COORDINATE_STOPS_SQL = _M + """
SELECT CAST(count(*) FILTER (WHERE has_valid_coordinate = 1) AS BIGINT) AS valid_coordinate_stops FROM stops"""
INVALID_COORDINATE_STOPS_SQL = _M + """
SELECT CAST(count(*) FILTER (WHERE has_valid_coordinate = 0) AS BIGINT) AS invalid_coordinate_stops FROM stops"""
STOPS_WITHOUT_ROUTES_SQL = _M + """
SELECT CAST(count(*) AS BIGINT) AS stops_without_routes FROM stops WHERE stop_id NOT IN (SELECT stop_id FROM bridge)"""
TOTAL_UNIQUE_ROUTES_SQL = _M + "SELECT CAST(count(*) AS BIGINT) AS total_unique_routes FROM routes"
TOTAL_STOP_ROUTE_RELATIONS_SQL = _M + "SELECT CAST(count(*) AS BIGINT) AS total_stop_route_relations FROM bridge"
TOTAL_QUALITY_ISSUES_SQL = _M + "SELECT CAST(count(*) AS BIGINT) AS total_quality_issues FROM issues"
