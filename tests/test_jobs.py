"""The batch jobs: outputs replaced on rerun, a failing stage stops the refresh, ad-hoc SQL on the model."""

from __future__ import annotations

import json
import os

import pytest

from transitlens.plans import jobs
from transitlens.plans.model import StopModel
from transitlens.plans.sql import run_sql
from transitlens.sources.tables import read_stop_feed


def test_refresh_stops_at_the_first_failure(spark, small_dir, scratch):
    def hook(stage):
        if stage == "named_reports":
            raise RuntimeError("made-up failure for the test")

    row = jobs.end_to_end_refresh(read_stop_feed(spark, small_dir), scratch, stage_hook=hook).first()
    assert row.run_status == "failed"
    assert row.clean_stop_count > 0 and row.unique_route_count > 0
    summary = json.loads(spark.read.text(os.path.join(scratch, "run_summary")).first()[0])
    assert [(s["stage"], s["status"]) for s in summary["stages"]] == [
        ("clean_feed", "success"), ("load_model_tables", "success"), ("named_reports", "failed")]
    assert summary["run_status"] == "failed"
    assert not os.path.exists(os.path.join(scratch, "reports"))


def test_refresh_reruns_give_the_same_row(spark, small_dir, scratch):
    feed = read_stop_feed(spark, small_dir)
    first = tuple(jobs.end_to_end_refresh(feed, scratch).first())
    second = tuple(jobs.end_to_end_refresh(feed, scratch).first())
    assert first == second and first[0] == "success"
    summary = json.loads(spark.read.text(os.path.join(scratch, "run_summary")).first()[0])
    assert [s["stage"] for s in summary["stages"]] == jobs.STAGES


def test_clean_feed_refuses_a_broken_model(spark, small_dir, scratch):
    m = StopModel.from_feed(read_stop_feed(spark, small_dir))
    broken = StopModel(feed=m.feed, parsed=m.parsed, stops=m.stops.unionByName(m.stops.limit(1)),
                       stop_routes=m.stop_routes, routes=m.routes, data_quality_issues=m.data_quality_issues,
                       rejected_rows=m.rejected_rows)
    with pytest.raises(ValueError, match="stops_id_repeated"):
        jobs.clean_feed(broken, scratch)
    assert not os.path.exists(os.path.join(scratch, "stops.parquet"))


def test_run_sql_binds_parameters(spark, small_dir):
    m = StopModel.from_feed(read_stop_feed(spark, small_dir))
    got = run_sql(m, "SELECT count(*) AS n FROM stop_routes WHERE route_number = :route", route="2").first().n
    assert got == m.stop_routes.where("route_number = '2'").count()
