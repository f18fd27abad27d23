"""Hot keys are dealt over several tasks without a change to the joined rows, and stored lookups outlive a session."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from transitlens.operators.components import component_roots
from transitlens.operators.spread import join_spread
from transitlens.plans import queries as q
from transitlens.plans.model import forget_models


def test_a_dominant_key_is_spread(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("k"), "id")
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    joined = join_spread(rows, per_key.where("k != 9"), "k", most=100)
    assert sorted(map(tuple, joined.collect())) == sorted((k, i, 2999 if k == 7 else i) for i in range(3000) for k in [7 if i % 3 else i] if k != 9)
    assert join_spread(rows, per_key.where("k = 7"), "k", "left_semi", most=100).columns == ["k", "id"]


def test_components_of_a_hub_larger_than_one_task(spark, monkeypatch):
    monkeypatch.setattr(join_spread, "__defaults__", ("inner", 50))
    edges = [(0, i) for i in range(1, 400)] + [(500 + i, 501 + i) for i in range(60)] + [(399, 700), (900, 500)]
    roots = dict(map(tuple, component_roots(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert roots == {i: 0 for i in [*range(1, 400), 700]} | {i: 500 for i in [*range(501, 561), 900]}


def test_a_later_session_finds_the_stored_tables(spark, small_dir, monkeypatch):
    first = q.stop_detail(spark, small_dir)
    forget_models()  # as at the start of a session
    monkeypatch.setattr(q.jobs, "clean_feed", lambda *_: pytest.fail("the feed was cleaned again"))
    again = q.stop_detail(spark, small_dir)
    assert again.collect() == first.collect()
    assert os.path.commonpath([f.removeprefix("file://") for f in again.inputFiles()]).startswith(q.job_dir(spark, small_dir).removeprefix("file:"))
