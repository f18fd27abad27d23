"""Physical plans of the core queries: native expressions only, filters and columns pushed to the scan, and no
window that gathers an unbounded table into one partition."""

from __future__ import annotations

import pytest

from transitlens.plans import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = ["clean_stops", "stop_routes", "data_quality_issues", "route_pair_common_stop_counts", "transfer_hubs",
        "ranked_transfer_stops", "ranked_route_pairs", "top_transfer_hubs", "route_metrics", "kpis"]


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_plans(spark, small_dir, name):
    text = plan_text(getattr(q, name)(spark, small_dir))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["data_quality_issues", "ranked_transfer_stops", "ranked_route_pairs",
                                  "connected_components"])
def test_single_partition_only_after_an_aggregate(spark, small_dir, name):
    """Rows are gathered into one partition only from an aggregate: bucket sizes or distinct count values."""
    lines = plan_text(getattr(q, name)(spark, small_dir)).splitlines()
    gathers = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    for i in gathers:
        assert "HashAggregate" in lines[i + 1], lines[i:i + 2]


@pytest.mark.parametrize("name, key", [
    ("stop_detail", "EqualTo(stop_id,10007)"), ("routes_for_stop", "EqualTo(stop_id,10007)"),
    ("stops_for_route", "EqualTo(route_number,2)"), ("route_stop_map", "EqualTo(route_number,1)"),
    ("common_stops", "EqualTo(route_number,2)"), ("shared_routes_for_route", "EqualTo(route_number,2)"),
])
def test_lookup_filter_reaches_the_scan(spark, small_dir, name, key):
    text = plan_text(getattr(q, name)(spark, small_dir))
    pushed = [line for line in text.splitlines() if "FileScan parquet" in line and key in line]
    assert pushed and "InMemoryTableScan" not in text
