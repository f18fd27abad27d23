"""Reference SQL (DuckDB dialect) for the connected components of the stop-route graph.

Reachability is a recursive CTE over the route graph (routes meeting at a stop), whose size is the
square of the route component sizes, so it stays small; stops attach through their routes.
"""

from transitlens.operators.cleaning_reference_sql import STOP_MODEL_SQL

_R = STOP_MODEL_SQL.replace("WITH consts AS", "WITH RECURSIVE consts AS", 1) + """,
route_edges AS (SELECT route_1 AS a, route_2 AS b FROM pair_counts UNION ALL SELECT route_2, route_1 FROM pair_counts),
reach(r, x) AS (
  SELECT route_number, route_number FROM routes
  UNION
  SELECT reach.r, e.b FROM reach JOIN route_edges e ON reach.x = e.a
),
route_root AS (SELECT r AS route_number, min(x) AS root FROM reach GROUP BY r),
stop_root AS (
  SELECT b.stop_id, min(rr.root) AS root, count(*) AS degree
  FROM bridge b JOIN route_root rr ON b.route_number = rr.route_number GROUP BY b.stop_id
),
comp AS (
  SELECT sr.root, min(sr.stop_id) AS key, count(*) AS stop_count, sum(sr.degree) AS edge_count,
         (SELECT count(*) FROM route_root rr WHERE rr.root = sr.root) AS route_count
  FROM stop_root sr GROUP BY sr.root
  UNION ALL
  SELECT NULL, stop_id, 1, 0, 0 FROM stops WHERE stop_id NOT IN (SELECT stop_id FROM bridge)
),
numbered AS (
  SELECT *, stop_count + route_count AS node_count,
         row_number() OVER (ORDER BY stop_count + route_count DESC, key) AS component_id
  FROM comp
)
"""

CONNECTED_COMPONENTS_SQL = _R + """
SELECT CAST(component_id AS BIGINT) AS component_id, CAST(node_count AS BIGINT) AS node_count,
       CAST(stop_count AS BIGINT) AS stop_count, CAST(route_count AS BIGINT) AS route_count,
       CAST(edge_count AS BIGINT) AS edge_count, CASE WHEN node_count = 1 THEN 1 ELSE 0 END AS is_isolated
FROM numbered ORDER BY component_id"""

COMPONENT_MEMBERSHIP_SQL = _R + """
SELECT 'stop_' || CAST(sr.stop_id AS VARCHAR) AS node_id, CAST(n.component_id AS BIGINT) AS component_id
FROM stop_root sr JOIN numbered n ON sr.root = n.root
UNION ALL
SELECT 'stop_' || CAST(key AS VARCHAR), CAST(component_id AS BIGINT) FROM numbered WHERE root IS NULL
UNION ALL
SELECT 'route_' || rr.route_number, CAST(n.component_id AS BIGINT) FROM route_root rr JOIN numbered n ON rr.root = n.root"""

NETWORK_SUMMARY_SQL = _R + """
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'total_nodes' AS metric, (SELECT count(*) FROM stops) + (SELECT count(*) FROM routes) AS value
  UNION ALL SELECT 'stop_nodes', (SELECT count(*) FROM stops)
  UNION ALL SELECT 'route_nodes', (SELECT count(*) FROM routes)
  UNION ALL SELECT 'total_edges', (SELECT count(*) FROM bridge)
  UNION ALL SELECT 'connected_components', (SELECT count(*) FROM numbered)
  UNION ALL SELECT 'largest_component_size', (SELECT coalesce(max(node_count), 0) FROM numbered)
  UNION ALL SELECT 'isolated_nodes', (SELECT count(*) FROM stops WHERE stop_id NOT IN (SELECT stop_id FROM bridge)))"""
