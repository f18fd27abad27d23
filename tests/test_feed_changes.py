"""Tables replaced from outside Spark, and inputs at the edges of what the parsers accept."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from transitlens import schemas
from transitlens.functions.ids import parse_stop_id
from transitlens.functions.json_profile import profile_body
from transitlens.plans import queries as q
from transitlens.sources.raw_csv import read_raw_feed
from transitlens.streaming.probes import append_batch


def _write_feed(folder: str, stops: int) -> None:
    rows = [(2 + k, str(500 + k), f"Stop {k}", "38.4", "27.1", "5-6") for k in range(stops)]
    pd.DataFrame(rows, columns=[f.name for f in schemas.RAW_FEED.fields]).to_parquet(os.path.join(folder, "stop_feed.parquet"))


def test_replaced_feed_is_read_anew(spark, scratch):
    _write_feed(scratch, 3)
    assert q.total_stops(spark, scratch).first()[0] == 3
    _write_feed(scratch, 10)
    assert q.total_stops(spark, scratch).first()[0] == 10
    assert {r.table_name: r.row_count for r in q.clean_feed(spark, scratch).collect()}["stops"] == 10
    _write_feed(scratch, 7)
    refreshed = q.end_to_end_refresh(spark, scratch).first()
    assert (refreshed.run_status, refreshed.raw_record_count, refreshed.clean_stop_count) == ("success", 7, 7)


@pytest.mark.parametrize("text, value", [
    ("1e2147483647", None), ("1.5e-2147483648", None), ("0e2147483648", 0), ("1e99999999999999999999", None), ("12e1", 120),
])
def test_stop_ids_with_huge_exponents(spark, text, value):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(parse_stop_id(frame.t)).first()[0] == value


@pytest.mark.parametrize("body, expected", [
    ("[" + "7" * 5000 + "]", (True, "list", None, None)),
    ('{"n": ' + "7" * 5000 + "}", (True, "object", ["n"], ["int"])),
    ("[" * 50_000 + "]" * 50_000, (True, "list", None, None)),
    ('[{"a": 1.5, "b": ' + "[" * 50_000 + "]" * 50_000 + "}]", (True, "list", ["a", "b"], ["float", "list"])),
    ("[" * 50_000 + "]" * 49_999, (False, "none", None, None)),
    ("[" * 50_000 + "1,]" + "]" * 49_999, (False, "none", None, None)),
])
def test_long_numbers_and_deep_nesting(body, expected):
    assert profile_body(body) == expected


def test_capture_is_stored_once_under_any_time_zone(spark, scratch):
    row = (1, "10007", dt.datetime(2026, 6, 3, 23, 30, tzinfo=dt.timezone.utc), 200, 5.0, "[]", None)
    captures, table = spark.createDataFrame([row], schemas.ARRIVAL_CAPTURES), os.path.join(scratch, "table")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for k, other in enumerate(("UTC", "Europe/Istanbul", "America/Lima")):
            spark.conf.set("spark.sql.session.timeZone", other)
            append_batch(captures, k, table)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert spark.read.parquet(table).count() == 1


def test_quoted_line_break_stays_in_its_cell(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('DURAK_ID;DURAK_ADI;ENLEM;BOYLAM;DURAKTAN_GECEN_HATLAR\n1;"Two\nlines";38.4;27.1;5\n2;Plain;38.4;27.1;6\n')
    rows = read_raw_feed(spark, path).orderBy("source_row_number").collect()
    assert [(r.source_row_number, r.durak_id, r.durak_adi) for r in rows] == [(2, "1", "Two\nlines"), (3, "2", "Plain")]


def test_lost_feed_rows_are_found(spark):
    from transitlens.operators import checks, cleaning
    feed = spark.createDataFrame([(k, str(k), "S", "38.4", "27.1", "5") for k in range(2, 6)], schemas.RAW_FEED)
    parsed = cleaning.parse_feed(feed.where("source_row_number > 2"))
    found = checks.check_row_counts(feed, parsed, cleaning.clean_stops(parsed), cleaning.rejected_rows(parsed)).collect()
    assert {r.check_name: r.violations for r in found}["feed_rows_unaccounted"] == 1
