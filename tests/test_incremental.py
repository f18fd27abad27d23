"""Refreshing stored stops from a newer export, against comparing both versions in memory."""

from __future__ import annotations

import os

from transitlens import schemas
from transitlens.plans.incremental import read_stops, refresh_stops, store_stops
from transitlens.plans.model import StopModel

OLD = [(2, "1", "Park", "38.40", "27.10", "5-7"), (3, "2", "Quay", "38.41", "27.11", "7"), (4, "3", "Mill", "38.42", "27.12", "9"),
       (5, "4", "Gate", None, None, None), (6, "5", "Hill", "38.43", "27.13", "10-2"), (7, "6", "Yard", "38.44", "27.14", "1")]
NEW = [(2, "1", "Park", "38.40", "27.10", "7-5"), (3, "2", "QUAY", "38.41", "27.11", "7-007-10"), (4, "3", "Mill", "38.42", "27.15", None),
       (5, "4", "Gate", None, None, None), (6, "6", "Yard", None, "27.14", "1"), (7, "8", None, "38.45", "27.15", "3-12"), (8, "9", "Bare", None, None, None)]
EXPECTED = [(2, "changed", True, False, ["007", "10"], []), (3, "changed", False, True, [], ["9"]), (5, "removed", None, None, [], ["10", "2"]),
            (6, "changed", False, True, [], []), (8, "added", None, None, ["12", "3"], []), (9, "added", None, None, [], [])]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refreshed_tables_equal_a_full_refresh(spark, scratch):
    old, new = (StopModel.from_feed(spark.createDataFrame(feed, schemas.RAW_FEED)) for feed in (OLD, NEW))
    store_stops(old, scratch)
    files = {f for f in os.listdir(f"{scratch}/stops.parquet") if f.startswith("bucket=")}
    kept = {f: os.listdir(f"{scratch}/stops.parquet/{f}") for f in files}
    assert rows(refresh_stops(new, scratch)) == EXPECTED
    stops, bridge = read_stops(spark, scratch)
    assert rows(stops) == rows(new.stops) and rows(bridge) == rows(new.stop_routes)
    # Stops 1 and 4 are as before, and so are the files of their buckets.
    assert sum(os.listdir(f"{scratch}/stops.parquet/{f}") == names for f, names in kept.items()) == 2
    assert rows(refresh_stops(new, scratch)) == []
    assert rows(read_stops(spark, scratch)[0]) == rows(new.stops)


def test_everything_goes_and_comes_back(spark, scratch):
    empty, full = (StopModel.from_feed(spark.createDataFrame(feed, schemas.RAW_FEED)) for feed in ([], OLD))
    store_stops(full, scratch)
    assert {r.change for r in refresh_stops(empty, scratch).collect()} == {"removed"}
    assert read_stops(spark, scratch)[0].count() == read_stops(spark, scratch)[1].count() == 0
    assert [r.change for r in refresh_stops(full, scratch).collect()] == ["added"] * 6
    assert rows(read_stops(spark, scratch)[1]) == rows(full.stop_routes)
