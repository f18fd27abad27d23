"""Profiling of captured responses, and the streaming probe table across restarts."""

from __future__ import annotations

import datetime as dt
import os

from transitlens import config as C
from transitlens import schemas
from transitlens.operators import responses
from transitlens.streaming.probes import read_probe_table, start_probe_stream

T0 = dt.datetime(2026, 6, 1, 8, 0, 0)

# Made-up captured responses covering each shape and error.
CAPTURES = [
    (1, "10007", T0, 200, 120.5, '[{"KalanDurakSayisi":3,"HattinYonu":1,"KoorY":"38.4","BisikletAparatliMi":true,'
                                 '"KoorX":"27.1","EngelliMi":false,"HatNumarasi":5,"HatAdi":"A - B","OtobusId":7,'
                                 '"x":3.0,"y":null,"z":[1],"w":{}}]', None),
    (2, "10007", T0, 200, 80.0, "[]", None),
    (3, "10008", T0, 429, 50.0, '{"message":"Istek limiti asildi"}', None),
    (4, "10009", T0, 404, 50.0, "{}", None),
    (5, "10010", T0, 200, 10.0, "42", None),
    (6, "10011", T0, 200, 10.0, "null", None),
    (7, "10012", T0, 502, 10.0, "<html><body>" + "x" * 400 + "</body></html>", None),
    (8, "10013", T0, None, None, None, "Timeout"),
    (9, "10014", T0, None, None, None, "ConnectionError"),
    (10, "10015", T0, 200, 10.0, '[{"a":1', None),
    (11, "10016", T0, 200, 10.0, "[1, 2]", None),
    (12, "10017", T0, 200, 10.0, '{"a": NaN}', None),
    (13, "10018", T0, 200, 10.0, None, None),
]


def test_shapes_errors_and_snippets(spark):
    df = spark.createDataFrame(CAPTURES, schemas.ARRIVAL_CAPTURES)
    got = {r.capture_id: r for r in responses.probe_records(df).collect()}
    shapes = {k: (r.response_shape, r.error_type) for k, r in got.items()}
    assert shapes == {1: ("list", None), 2: ("empty", None), 3: ("object", None), 4: ("empty", None),
                      5: ("none", None), 6: ("none", None), 7: ("none", "JSONDecodeError"), 8: (None, "Timeout"),
                      9: (None, "ConnectionError"), 10: ("none", "JSONDecodeError"), 11: ("list", None),
                      12: ("none", "JSONDecodeError"), 13: (None, None)}
    assert len(got[7].raw_snippet) == 200 and got[7].error_message == C.MSG_JSON_DECODE
    assert got[1].raw_snippet == CAPTURES[0][5][:300]
    assert got[8].error_message == C.MSG_TIMEOUT and got[8].raw_snippet is None
    assert got[9].error_message == C.MSG_CONNECTION
    assert got[1].field_names[:3] == ["KalanDurakSayisi", "HattinYonu", "KoorY"]
    assert got[1].field_types == {"KalanDurakSayisi": "int", "HattinYonu": "int", "KoorY": "str",
                                  "BisikletAparatliMi": "bool", "KoorX": "str", "EngelliMi": "bool",
                                  "HatNumarasi": "int", "HatAdi": "str", "OtobusId": "int", "x": "float",
                                  "y": "NoneType", "z": "list", "w": "dict"}
    assert got[3].field_names == ["message"] and got[3].field_types == {"message": "str"}
    for k in (2, 4, 5, 7, 8, 11, 13):
        assert got[k].field_names is None and got[k].field_types is None


def _release(spark, rows, folder):
    spark.createDataFrame(rows, schemas.ARRIVAL_CAPTURES).coalesce(1).write.parquet(folder)


def test_stream_keeps_late_captures_and_drops_repeats_across_restarts(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "checkpoint"))
    day = dt.timedelta(days=1)
    first = [(1, "1", T0, 200, 1.0, "[]", None), (2, "2", T0 + day, 200, 1.0, "{}", None),
             (1, "1", T0, 200, 1.0, "[]", None)]
    second = [(3, "3", T0 + 2 * day, 200, 1.0, "42", None), (2, "2", T0 + day, 200, 1.0, "{}", None),
              (4, "4", T0 - 9 * day, None, None, None, "Timeout")]
    _release(spark, first, os.path.join(landing, "r0"))
    start_probe_stream(spark, landing, table, ckpt).awaitTermination()
    _release(spark, second, os.path.join(landing, "r1"))
    start_probe_stream(spark, landing, table, ckpt).awaitTermination()
    # A restart with nothing new adds nothing.
    start_probe_stream(spark, landing, table, ckpt).awaitTermination()
    got = sorted((r.capture_id, r.response_shape, r.error_type) for r in read_probe_table(spark, table).collect())
    assert got == [(1, "empty", None), (2, "empty", None), (3, "none", None), (4, None, "Timeout")]


def test_capture_latency_by_stop_matches_exact_figures(spark, odd_dir):
    from tests.conftest import duck_over
    from transitlens.operators.responses_reference_sql import CAPTURE_LATENCY_EXACT_SQL
    from transitlens.plans import queries as q
    got = {r.stop: r for r in q.capture_latency_by_stop(spark, odd_dir).collect()}
    want = duck_over(odd_dir).execute(CAPTURE_LATENCY_EXACT_SQL).fetchall()
    assert len(got) == len(want)
    for stop, captures, failed, mean, mx, median, p95 in want:
        r = got[stop]
        assert (r.captures, r.failed_captures) == (captures, failed)
        assert r.failure_rate == failed / captures
        if mean is None:
            assert r.mean_response_time_ms is None and r.p95_response_time_ms is None
            continue
        assert abs(r.mean_response_time_ms - mean) < 1e-6 and r.max_response_time_ms == mx
        # Approximate percentiles lie within the observed range and near the exact ones.
        assert r.median_response_time_ms <= mx and r.p95_response_time_ms <= mx
        if captures >= 50:
            assert abs(r.p95_response_time_ms - p95) <= 0.1 * p95 + 50


def test_replayed_batch_appends_nothing_twice(spark, scratch):
    from transitlens.streaming.probes import append_batch
    table = os.path.join(scratch, "table")
    batch = spark.createDataFrame([(1, "1", T0, 200, 1.0, "[]", None), (2, "2", T0, 200, 1.0, "{}", None)],
                                  schemas.ARRIVAL_CAPTURES)
    append_batch(batch.limit(1), 0, table)  # a first attempt that stored only part of the batch
    append_batch(batch, 0, table)           # the replay of the whole batch
    append_batch(batch, 0, table)
    assert sorted(r.capture_id for r in read_probe_table(spark, table).collect()) == [1, 2]
