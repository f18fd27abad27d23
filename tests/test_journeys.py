"""Rides, nearest stops and critical stops against searches over the whole network in memory."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from transitlens.operators import critical, nearest, rides

STOPS = "stop_id long, stop_name string, latitude double, longitude double, has_valid_coordinate int"


def network(spark, links, extra_stops=()):
    stops = [(i, f"Stop {i}", None, None, 0) for i in sorted({s for s, _ in links} | set(extra_stops))]
    return spark.createDataFrame(stops, STOPS), spark.createDataFrame(links, "stop_id long, route_number string")


def rides_from(links, start, closed=None):
    """Rides to every stop within reach, with one stop closed."""
    by_stop, by_route = defaultdict(set), defaultdict(set)
    for stop, route in links:
        if stop != closed:
            by_stop[stop].add(route)
            by_route[route].add(stop)
    found, queue = {start: 0}, [start]
    for stop in queue:
        for route in by_stop[stop]:
            for other in by_route.pop(route, ()):
                if other not in found:
                    found[other] = found[stop] + 1
                    queue.append(other)
    return found


CHAIN = [(i, str(i + k)) for i in range(30) for k in (0, 1)]  # every stop joins two routes
STAR = [(1, str(i)) for i in range(25)] + [(100 + i, str(i)) for i in range(20)]
LOOP = [(i, str((i + k) % 12)) for i in range(12) for k in (0, 1)] + [(50, "3"), (51, "x"), (3, "x")]


def random_links(seed):
    rng = random.Random(seed)
    return sorted({(rng.randrange(40), f"{rng.randrange(22):03d}") for _ in range(52)})


@pytest.mark.parametrize("links", [CHAIN, random_links(1)])
def test_fewest_rides(spark, links):
    stops, bridge = network(spark, links, [900])
    found = {r.stop_id: r.rides for r in rides.fewest_rides(stops, bridge, 7).collect()}
    reached = rides_from(links, 7)
    assert found == {s: reached.get(s) for s in [900, *{s for s, _ in links}]}


def test_rides_from_an_unknown_or_routeless_stop(spark):
    stops, bridge = network(spark, LOOP, [900])
    assert {r.rides for r in rides.fewest_rides(stops, bridge, 12345).collect()} == {None}
    assert {r.stop_id for r in rides.fewest_rides(stops, bridge, 900).where("rides = 0").collect()} == {900}


def test_critical_stops_match_closing_each_stop(spark):
    separate = [CHAIN, STAR, LOOP, random_links(2), random_links(3), [(1, "a"), (2, "b")]]
    links = [(1000 * k + stop, f"{k}/{route}") for k, part in enumerate(separate) for stop, route in part]
    expected = []
    for stop in {s for s, _ in links}:
        left, groups = set(rides_from(links, stop)) - {stop}, []
        while left:
            groups.append(set(rides_from(links, next(iter(left)), closed=stop)))
            left -= groups[-1]
        sizes = [len(g) for g in groups]
        if len(sizes) > 1:
            expected.append((stop, f"Stop {stop}", len(sizes), sum(sizes) - max(sizes)))
    stops, bridge = network(spark, links, [900])
    assert sorted(map(tuple, critical.critical_stops(stops, bridge).collect())) == sorted(expected)


def metres(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_served_stop_matches_measuring_every_pair(spark):
    rng = random.Random(5)
    places = {i: (38.4 + rng.gauss(0, 0.05), 27.1 + rng.gauss(0, 0.05)) for i in range(120)}
    places |= {200: (38.4, 27.1), 201: (38.4, 27.1), 202: (38.4, 27.1),  # one place
               210: (-89.9, 10.0), 211: (12.0, 179.99), 212: (12.0, -179.9), 213: (12.0, 179.0),  # far off, near a pole, across the date line
               220: (50.0, 5.0), 221: (50.0 + 2e-9, 5.01), 222: (50.0, 5.01), 223: (50.0, 4.9)}  # 221 and 222 are a fraction of 1 mm apart
    served = {i for i in places if i % 3 == 0 or i in (201, 202, 212, 213, 221, 222)} - {210, 211, 220, 223}
    rows = [(i, f"Stop {i}", *p, 1) for i, p in places.items()] + [(300, "No place", None, None, 0), (303, "No place", None, None, 0)]
    stops = spark.createDataFrame(rows, STOPS)
    bridge = spark.createDataFrame([(i, r) for i in [*served, 303] for r in ("1", "2")], "stop_id long, route_number string")
    found = {r.stop_id: r for r in nearest.nearest_served_stops(stops, bridge).collect()}
    assert set(found) == set(places) - served
    for stop, row in found.items():
        away = {i: metres(places[stop], places[i]) for i in served}
        least = min(away.values())
        assert row.distance_m == pytest.approx(least, abs=1e-6)
        assert row.nearest_stop_id == min(i for i, d in away.items() if d <= least + 0.001)
        assert row.nearest_stop_name == f"Stop {row.nearest_stop_id}"
    nobody = nearest.nearest_served_stops(stops, bridge.where(F.lit(False)))
    assert {(r.nearest_stop_id, r.nearest_stop_name, r.distance_m) for r in nobody.collect()} == {(None, None, None)}


def test_stop_reach_matches_riding(spark):
    rng = random.Random(9)
    links = sorted({*random_links(4), *[(1000 + i, "long") for i in range(3000)], *[(1000 + rng.randrange(3000), f"side {k % 3}") for k in range(2500)],
                    (5000, "alone"), (5001, "x"), (5002, "x"), (5002, "y"), (5003, "y")})
    stops, bridge = network(spark, links, [900])
    by_stop, by_route = defaultdict(set), defaultdict(set)
    for stop, route in links:
        by_stop[stop].add(route)
        by_route[route].add(stop)

    def ride(places):
        return set().union(*[by_route[r] for r in set().union(*[by_stop[p] for p in places])])

    found = {r.stop_id: r for r in rides.stop_reach(stops, bridge).collect()}
    assert set(found) == {900, *by_stop}
    one = {frozenset(by_stop[s]): ride([s]) for s in found}
    two = {routes: ride(reached) for routes, reached in one.items()}
    for stop, row in found.items():
        for reached, number in ((one, row.direct_stops), (two, row.one_change_stops)):
            exact = len(reached[frozenset(by_stop[stop])] - {stop})
            assert abs(number - exact) <= (0.1 * exact if exact > 500 else 0)


def shuffled_bytes(plan):
    """What the exchanges of a finished plan have written, those of adaptive stages included."""
    kind = plan.nodeName()
    if kind == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    own = plan.metrics().apply("shuffleBytesWritten").value() if kind == "Exchange" else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


@pytest.mark.parametrize("most", [rides.LINKS_PER_PLACE, 3000])
def test_stop_reach_sends_sketches_to_neighbourhoods(spark, monkeypatch, most):
    monkeypatch.setattr(rides, "LINKS_PER_PLACE", most)
    rng = random.Random(3)
    # Routes in a row: each stop has five of the 20 next to it.
    links = [(stop, f"{stop // 20 + k}") for stop in range(6000) for k in rng.sample(range(20), 5)]
    stops, bridge = network(spark, links)
    found = rides.stop_reach(stops, bridge)
    rows = found.collect()
    assert shuffled_bytes(found._jdf.queryExecution().executedPlan()) < 180 * len(links)
    by_stop, by_route = defaultdict(set), defaultdict(set)
    for stop, route in links:
        by_stop[stop].add(route)
        by_route[route].add(stop)
    direct = {stop: set().union(*[by_route[r] for r in routes]) for stop, routes in by_stop.items()}
    changed = {route: set().union(*[direct[s] for s in served]) for route, served in by_route.items()}
    for row in rows:
        assert row.direct_stops == pytest.approx(len(direct[row.stop_id]) - 1, rel=0.1)
        assert row.one_change_stops == pytest.approx(len(set().union(*[changed[r] for r in by_stop[row.stop_id]])) - 1, rel=0.1)
