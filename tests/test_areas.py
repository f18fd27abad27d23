"""Stop areas and map tiles against measuring every pair of stops and placing every stop in memory."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

import pytest

from transitlens.config import DEFAULT
from transitlens.operators.areas import _cells_around, map_tiles, stop_areas

STOPS = "stop_id long, stop_name string, latitude double, longitude double, has_valid_coordinate int"


def metres(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def made_up_stops():
    rng = random.Random(11)
    rows = [(i, rng.choice(["Park", "park", "Quay"]), 38.4 + rng.gauss(0, 0.05), 27.1 + rng.gauss(0, 0.05), 1) for i in range(240)]
    rows += [(300 + i, "Line", 38.3, 27.0 + i * 0.02, 1) for i in range(25)]  # a chain with steps of 1,745 m
    rows += [(400 + i, "Crowd", 38.5 + i % 9 * 1e-5, 27.2 + i // 9 * 1e-5, 1) for i in range(80)]
    rows += [(500, "Crowd", 38.5, 27.2, 1), (501, "Crowd", 38.518, 27.2, 1), (502, "Crowd", 38.5 - 0.0179, 27.2, 1)]  # 1,993 m, 1,990 m off
    rows += [(600 + i, DEFAULT.fill_name, 38.4, 27.1, 1) for i in range(3)] + [(610 + i, "Park", None, None, 0) for i in range(3)]
    rng.shuffle(rows)
    bridge = sorted({(r[0], rng.choice(["1", "01", "2", "3", "4"])) for r in rows for _ in range(2) if r[0] % 4})
    return rows, bridge


@pytest.mark.parametrize("limit", [0.0, 150.0, 2000.0, 3e7])
def test_areas_match_linking_every_pair(spark, limit):
    rows, bridge = made_up_stops()
    area = {r[0]: r[0] for r in rows}

    def top(i):
        while area[i] != i:
            i = area[i]
        return i

    placed = [r for r in rows if r[4] and r[1] != DEFAULT.fill_name]
    for a in placed:
        for b in placed:
            if a[0] < b[0] and a[1] == b[1] and metres(a[2:4], b[2:4]) <= limit:
                low, high = sorted((top(a[0]), top(b[0])))
                area[high] = low
    members, routes = defaultdict(set), defaultdict(set)
    for i in area:
        members[top(i)].add(i)
    for stop, route in bridge:
        routes[top(stop)].add(route)
    found = stop_areas(spark.createDataFrame(rows, STOPS), spark.createDataFrame(bridge, "stop_id long, route_number string"), limit)
    assert sorted(map(tuple, found.collect())) == sorted((i, top(i), len(members[top(i)]), len(routes[top(i)])) for i in area)


def test_tiles_match_placing_every_stop(spark):
    rows, bridge = made_up_stops()
    routes, expected = defaultdict(set), defaultdict(list)
    for stop, route in bridge:
        routes[stop].add(route)
    for i, _, lat, lon, valid in rows:
        for z in range(19) if valid else ():
            phi = math.radians(lat)
            expected[z, math.floor(2 ** z * (lon + 180) / 360), math.floor(2 ** z * (1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2)].append((lat, lon, routes[i]))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in map_tiles(spark.createDataFrame(rows, STOPS), spark.createDataFrame(bridge, "stop_id long, route_number string")).collect()}
    assert set(found) == set(expected)
    for tile, inside in expected.items():
        assert found[tile][:2] == (len(inside), len(set().union(*[r for *_, r in inside])))
        assert found[tile][2:] == pytest.approx([sum(p[k] for p in inside) / len(inside) for k in (0, 1)], abs=1e-9)


def test_no_stops(spark):
    stops, bridge = spark.createDataFrame([], STOPS), spark.createDataFrame([], "stop_id long, route_number string")
    assert stop_areas(stops, bridge, 100).count() == map_tiles(stops, bridge).count() == 0


def test_only_cells_that_can_hold_stops_are_looked_up(spark):
    side = 2000 / 6_371_000 / 1.74
    place = [math.cos(math.radians(38.4)) * math.cos(math.radians(27.1)), math.cos(math.radians(38.4)) * math.sin(math.radians(27.1)), math.sin(math.radians(38.4))]
    cells = spark.createDataFrame([("A", [math.floor((x + 1) / side) for x in place], 1)], "stop_name string, cell array<long>, node long")
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    around = _cells_around(cells, steps, side)
    assert around.schema.simpleString() == "struct<a:bigint,key:bigint>"
    assert 8 <= around.count() <= len(steps) * 2 // 3
