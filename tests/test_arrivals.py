"""Typed arrivals, the live route check and the hourly activity stream on made-up answers of the arrivals service."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone

from transitlens import schemas
from transitlens.operators import arrivals, responses
from transitlens.plans import jobs
from transitlens.streaming.activity import hourly_figures, read_activity, start_activity_stream

START = datetime(2026, 6, 1, 10, 30, tzinfo=timezone.utc)


def captures(spark, answers):
    """Captures from (capture_id, stop, minutes after the start, body[, transport error])."""
    return spark.createDataFrame([(i, stop, START + timedelta(minutes=m), 200, 1.0, body, error[0] if error else None)
                                  for i, stop, m, body, *error in answers], schemas.ARRIVAL_CAPTURES)


def typed(spark, *objects):
    rows = arrivals.arrivals(arrivals.parsed_answers(captures(spark, [(1, " 7.0", 0, "[" + ",".join(objects) + "]")])))
    return {r.position: r for r in rows.collect()}


def test_cells_are_typed(spark):
    got = typed(
        spark, '{"HatNumarasi": 3.0, "OtobusId": "1e3", "KalanDurakSayisi": 2.5, "HattinYonu": 9223372036854775808, "HatAdi": " A - B "}',
        "5", '{"KoorX": "27,5", "KoorY": 1e999, "HatNumarasi": " 007 ", "BisikletAparatliMi": true, "EngelliMi": "true", "HatAdi": 4}',
        '{"HatNumarasi": 1, "HatNumarasi": 2, "hatnumarasi": 3, "KoorX": "1.234,5", "KoorY": -27, "OtobusId": true, "HatAdi": "\\ud800"}',
        "null", '{"HatNumarasi": [1], "OtobusId": "", "KoorX": null}')
    assert sorted(got) == [1, 3, 4, 6]
    assert (got[1].stop_id, got[1].route_number, got[1].bus_id, got[1].stops_away, got[1].direction, got[1].route_name) == (7, 3, 1000, None, None, " A - B ")
    assert (got[3].coord_x, got[3].coord_y, got[3].route_number, got[3].bike_rack, got[3].accessible, got[3].route_name) == (27.5, None, 7, True, None, None)
    assert (got[4].route_number, got[4].coord_x, got[4].coord_y, got[4].bus_id, got[4].route_name) == (2, None, -27.0, None, "\\ud800")
    assert got[6].route_number is None and got[6].bus_id is None and got[6].coord_x is None


ANSWERS = [
    (1, "5", 0, '[{"HatNumarasi": 7, "OtobusId": 1}, {"HatNumarasi": "007", "OtobusId": 2}]'),
    (1, "5", 0, '[{"HatNumarasi": 7, "OtobusId": 1}, {"HatNumarasi": "007", "OtobusId": 2}]'),
    (2, "5", 50, '[{"HatNumarasi": 7, "OtobusId": 1}, {"HatNumarasi": 8, "OtobusId": null}]'),
    (3, "5.0", 5, "[]"),
    (4, "5", 6, "{}"),
    (5, "5", 7, "[1, 2"),
    (6, "5", 8, None, "Timeout"),
    (7, "6", 9, None),
    (8, "X", 10, '[{"HatNumarasi": 7, "OtobusId": 9}]'),
    (9, "6", -300, '[{"HatNumarasi": 0}, {"HatNumarasi": null}, {}]'),
    (10, "5", 20, "[" * 30_000 + "]" * 30_000),
]


def test_stored_arrivals_and_what_was_set_aside(spark, scratch):
    for _ in range(2):  # a rerun replaces the tables
        stored = jobs.store_arrivals(captures(spark, ANSWERS), scratch)
        assert sorted((r.capture_id, r.position, r.route_number) for r in stored.collect() if r.route_number is not None) == [
            (1, 1, 7), (1, 2, 7), (2, 1, 7), (2, 2, 8), (8, 1, 7), (9, 1, 0)]
        aside = spark.read.parquet(os.path.join(scratch, "unusable_captures.parquet"))
        assert sorted(r.capture_id for r in aside.collect()) == [5, 6, 7]


def test_live_route_check(spark):
    bridge = spark.createDataFrame([(5, "007"), (5, "7"), (5, "9"), (4, "00")], "stop_id long, route_number string")
    got = arrivals.live_route_check(bridge, arrivals.parsed_answers(captures(spark, ANSWERS)))
    stamp = {m: (START + timedelta(minutes=m)).replace(tzinfo=None) for m in (50, -300)}
    rows = {(r.stop_id, r.route_number): (r.in_feed, r.live_captures, r.last_seen, r.answered_captures) for r in got.collect()}
    assert rows == {(5, "7"): (True, 2, stamp[50], 4), (5, "9"): (True, 0, None, 4), (5, "8"): (False, 1, stamp[50], 4),
                    (4, "0"): (True, 0, None, 0), (6, "0"): (False, 1, stamp[-300], 1)}


def test_activity_is_corrected_by_late_and_repeated_captures(spark, scratch):
    def run(order, name):
        landing, sightings, table, checkpoint = (os.path.join(scratch, name, x) for x in ("landing", "sightings", "table", "checkpoint"))
        for k, part in enumerate(order):
            captures(spark, part).write.parquet(f"{landing}/{k}")
            start_activity_stream(spark, landing, sightings, table, checkpoint).awaitTermination()
        return sorted(tuple(r) for r in read_activity(spark, table).collect())

    ten, eleven, five = (datetime(2026, 6, 1, h) for h in (10, 11, 5))
    expected = [(five, 0, 1, 1, 0), (ten, 7, 2, 3, 3), (eleven, 7, 1, 1, 1), (eleven, 8, 1, 1, 0)]
    assert run([ANSWERS], "at once") == expected
    assert run([ANSWERS[2:5], ANSWERS[8:], ANSWERS[:1], ANSWERS[:4], ANSWERS[4:8]], "in parts") == expected


def test_sightings_are_dealt_out_before_they_are_counted(spark):
    # Made-up sightings: 20 routes in each of 5 hours, each seen in 10 captures by 2 buses.
    seen = spark.range(1_000).selectExpr("0L AS day", "id % 5 AS hour", "id AS capture_id", "id div 5 % 20 AS route_number",
                                         "id div 100 % 2 AS bus_id", "3L AS arrivals")
    figures = hourly_figures(seen, per_task=10)
    plan = figures._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(hour#") == plan.count(", 100), REPARTITION_BY_NUM") == 2 and "Expand" not in plan
    assert {tuple(r)[3:] for r in figures.collect()} == {(10, 30, 2)} and figures.count() == 100


def test_no_valid_body_stops_the_profile(spark):
    bodies = ['{"\\ud800": 1, "\\\\ud800": "x", "\\\\\\\\ud800": 2.0}', '[{"a\\udfff": null}]', json.dumps({"k": "\ud83d"})]
    rows = responses.probe_records(captures(spark, [(i, "1", 0, b) for i, b in enumerate(bodies)])).orderBy("capture_id").collect()
    assert len(set(rows[0].field_names)) == 3 and sorted(rows[0].field_types.values()) == ["float", "int", "str"]
    assert rows[1].field_types == {"a\\udfff": "NoneType"} and rows[2].field_types == {"k": "str"}


def test_silences_match_walking_through_each_routes_answers(spark):
    rng = random.Random(3)
    bridge = sorted({(rng.randrange(6), rng.choice(["7", "07", "8", "9", "10"])) for _ in range(14)} | {(50, "99"), (1, "66")})
    made = []
    for i in range(300):  # several answers share a time, and hours without any lie between
        named = [r for r in (7, 8, 9, 10) if rng.random() < 0.2]
        body = rng.choice(["{}", "[1", None]) if rng.random() < 0.1 else json.dumps([{"HatNumarasi": r} for r in named] + [{}])
        made.append((i, str(rng.randrange(7)), rng.randrange(40) * 25 + (3000 if i % 2 else 0), body))
    expected = {}
    for route in {r.lstrip("0") for _, r in bridge}:
        own = {str(s) for s, r in bridge if r.lstrip("0") == route}
        answers = sorted((m, i, f'"HatNumarasi": {route}}}' in body) for i, stop, m, body in made if stop in own and body and body[-1] == "]")
        runs, run = [], []
        for m, _, seen in [*answers, (0, 0, True)]:
            if seen:
                runs, run = [*runs, run], []
            else:
                run.append((START + timedelta(minutes=m)).replace(tzinfo=None))
        best = max(runs, key=len)
        if answers:
            expected[route] = (len(answers), sum(a[2] for a in answers), len(best), best[0] if best else None, best[-1] if best else None)
    rng.shuffle(made)
    got = arrivals.route_silences(spark.createDataFrame(bridge, "stop_id long, route_number string"),
                                  arrivals.parsed_answers(captures(spark, made + made[:50])))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected and "99" not in expected and "66" in expected
