"""Route pairs, rankings and components on a small hand-made network, a long chain and random graphs."""

from __future__ import annotations

import random

from transitlens import schemas
from transitlens.operators import graph, reports
from transitlens.operators.pairs import DEFAULT_CELL_SIZE, route_pair_counts, stop_route_pairs
from transitlens.plans import jobs
from transitlens.plans.model import StopModel

# stop_id, name, routes
NETWORK = [(1, "Pier", ["9", "10", "100"]), (2, "Market", ["9", "10"]), (3, "Market", ["100"]),
           (4, "Hill", ["7"]), (5, "Depot", []), (6, "Çarşı", [])]


def small_model(spark) -> StopModel:
    stops = spark.createDataFrame([(s, n, 38.4, 27.1, 1) for s, n, _ in NETWORK], schemas.STOPS)
    bridge = spark.createDataFrame([(s, r) for s, _, rs in NETWORK for r in rs], schemas.STOP_ROUTES)
    return StopModel.from_tables(stops, bridge)


def test_pairs_use_text_order(spark):
    m = small_model(spark)
    pairs = sorted(tuple(r) for r in reports.route_pair_common_stop_counts(m.stop_routes).collect())
    assert pairs == [("10", "100", 1), ("10", "9", 2), ("100", "9", 1)]
    ranked = {(r.route_1, r.route_2): r.common_stop_rank
              for r in reports.ranked_route_pairs(reports.route_pair_common_stop_counts(m.stop_routes)).collect()}
    assert ranked == {("10", "9"): 1, ("10", "100"): 2, ("100", "9"): 2}


def test_route_lists_and_ranks(spark):
    m = small_model(spark)
    hubs = reports.transfer_hubs(m.stops, m.stop_routes).collect()
    assert [(r.stop_id, r.route_list) for r in hubs] == [(1, "9, 10, 100"), (2, "9, 10")]
    top = reports.top_transfer_hubs(m.stops, m.stop_routes).collect()
    assert [(r.stop_id, r.connected_routes) for r in top] == [(1, "10, 100, 9"), (2, "10, 9")]
    ranks = {r.stop_id: r.transfer_rank for r in reports.ranked_transfer_stops(m.stops, m.stop_routes).collect()}
    assert ranks == {1: 1, 2: 2, 3: 3, 4: 3}


def test_components_and_summary(spark):
    m = small_model(spark)
    comps = graph.Components(m.stops, m.stop_routes)
    assert [tuple(r) for r in comps.table().collect()] == [
        (1, 6, 3, 3, 6, 0), (2, 2, 1, 1, 1, 0), (3, 1, 1, 0, 0, 1), (4, 1, 1, 0, 0, 1)]
    summary = dict((r.metric, r.value) for r in graph.network_summary(
        m.stops, m.routes, m.stop_routes, comps.table()).collect())
    assert summary == {"total_nodes": 10, "stop_nodes": 6, "route_nodes": 4, "total_edges": 7,
                       "connected_components": 4, "largest_component_size": 6, "isolated_nodes": 2}
    members = dict((r.node_id, r.component_id) for r in comps.membership().collect())
    assert members["stop_1"] == members["route_100"] == members["stop_3"] == 1
    assert members["route_7"] == members["stop_4"] == 2 and members["stop_5"] == 3 and members["stop_6"] == 4


def test_route_metrics_and_summary(spark):
    m = small_model(spark)
    connections = reports.route_connections(reports.route_pair_common_stop_counts(m.stop_routes))
    metrics = graph.route_metrics(connections)
    assert [tuple(r) for r in metrics.collect()] == [("10", 2, 3), ("9", 2, 3), ("100", 2, 2)]
    assert tuple(graph.route_network_summary(connections, metrics).first()) == (3, 3, 10, 2)


def test_empty_route_network(spark):
    empty = spark.createDataFrame([], schemas.STOP_ROUTES)
    connections = reports.route_connections(reports.route_pair_common_stop_counts(empty))
    assert tuple(graph.route_network_summary(connections, graph.route_metrics(connections)).first()) == (
        0, 0, None, None)


def union_find(stops, edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in stops:
        find(("s", s))
    for s, r in edges:
        a, b = find(("s", s)), find(("r", r))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    return sorted(sorted(g) for g in groups.values())


def components_of(spark, stops, edges):
    s = spark.createDataFrame([(i, f"s{i}", None, None, 0) for i in stops], schemas.STOPS)
    b = spark.createDataFrame(edges, schemas.STOP_ROUTES)
    membership = graph.Components(s, b).membership().collect()
    groups = {}
    for r in membership:
        kind, _, key = r.node_id.partition("_")
        node = ("s", int(key)) if kind == "stop" else ("r", key)
        groups.setdefault(r.component_id, set()).add(node)
    return sorted(sorted(g) for g in groups.values())


def test_long_chain_needs_many_rounds(spark):
    # Stop i joins route i and route i+1, so the graph is one path through 120 routes.
    stops = list(range(120))
    edges = [(i, str(i)) for i in stops] + [(i, str(i + 1)) for i in stops]
    assert components_of(spark, stops, edges) == union_find(stops, edges)


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    for _ in range(3):
        stops = list(range(rng.randint(5, 60)))
        edges = sorted({(rng.choice(stops), str(rng.randint(0, 40))) for _ in range(rng.randint(0, 80))})
        assert components_of(spark, stops, edges) == union_find(stops, edges)


def test_busy_stop_pairs_are_split_but_complete(spark):
    # One stop with 300 routes and a small cell size: every pair still appears exactly once.
    bridge = spark.createDataFrame([(1, str(r)) for r in range(300)] + [(2, "5"), (2, "7")], schemas.STOP_ROUTES)
    pairs = stop_route_pairs(bridge, cell_size=16)
    assert pairs.count() == 300 * 299 // 2 + 1
    assert pairs.distinct().count() == pairs.count()
    counts = dict(((r.route_1, r.route_2), r.common_stop_count) for r in route_pair_counts(bridge, 16).collect())
    assert counts[("5", "7")] == 2 and counts[("0", "1")] == 1


def test_pairs_at_each_stop_are_not_kept(spark):
    # They grow with the square of a stop's routes, so only the lists that they are read off stay in memory.
    pairs = jobs.report_results(small_model(spark))["route_pairs_by_stop"]
    assert not pairs.storageLevel.useMemory and not pairs.storageLevel.useDisk


def test_named_pairs_of_quiet_and_busy_stops(spark):
    busy = DEFAULT_CELL_SIZE + 1
    bridge = spark.createDataFrame([(1, str(r)) for r in range(busy)] + [(2, "5"), (2, "7"), (2, "10"), (3, "5")], schemas.STOP_ROUTES)
    stops = spark.createDataFrame([(i, f"Stop {i}", None, None, 0) for i in (1, 2, 3)], schemas.STOPS)
    pairs = reports.route_pairs_by_stop(stops, bridge)
    assert pairs.where("stop_id = 1 AND stop_name = 'Stop 1'").distinct().count() == busy * (busy - 1) // 2
    assert sorted(map(tuple, pairs.where("stop_id != 1").collect())) == [
        (2, "Stop 2", "10", "5"), (2, "Stop 2", "10", "7"), (2, "Stop 2", "5", "7")]


def test_pair_counts_are_shared_within_a_model(spark):
    m = small_model(spark)
    assert jobs.pair_counts(m) is jobs.pair_counts(m)
