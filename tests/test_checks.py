"""Every check reports zero on clean tables and catches a fault planted on purpose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitlens import schemas
from transitlens.operators import checks
from tests.test_network import small_model


def violations(report):
    return {r.check_name: r.violations for r in report.collect()}


def test_keys_and_foreign_keys(spark):
    m = small_model(spark)
    assert set(violations(checks.check_keys(m.stops, m.stop_routes, m.routes)).values()) == {0}
    dup_stops = m.stops.unionByName(m.stops.where("stop_id = 1"))
    dup_bridge = m.stop_routes.unionByName(m.stop_routes.limit(1))
    v = violations(checks.check_keys(dup_stops, dup_bridge, m.routes.unionByName(m.routes)))
    assert v == {"stops_id_null": 0, "stops_id_repeated": 1, "stop_routes_pair_repeated": 1, "routes_repeated": 4}
    orphan = m.stop_routes.unionByName(spark.createDataFrame([(99, "x")], schemas.STOP_ROUTES))
    assert violations(checks.check_foreign_keys(m.stops, orphan, m.routes)) == {
        "stop_routes_missing_stop": 1, "stop_routes_missing_route": 1}


def test_coordinates_and_domains(spark):
    m = small_model(spark)
    assert set(violations(checks.check_coordinates(m.stops)).values()) == {0}
    broken = m.stops.withColumn("has_valid_coordinate", F.when(F.col("stop_id") == 1, 0).otherwise(
        F.col("has_valid_coordinate"))).withColumn("latitude", F.when(F.col("stop_id") == 2, 45.0).otherwise(
        F.col("latitude")))
    assert violations(checks.check_coordinates(broken)) == {
        "flag_one_not_in_box": 1, "flag_zero_in_box": 1, "flag_total_mismatch": 0}
    bad_flag = m.stops.withColumn("has_valid_coordinate", F.lit(2))
    blank_route = m.routes.unionByName(spark.createDataFrame([(" ",)], schemas.ROUTES))
    rejected = spark.createDataFrame([(None, "x", None, None, None, None, "r")], schemas.REJECTED_ROWS)
    assert violations(checks.check_domains(bad_flag, blank_route, m.stop_routes, rejected)) == {
        "stops_flag_domain": 6, "routes_blank": 1, "rejected_rows_lineage": 1}


def test_table_contract(spark):
    m = small_model(spark)
    tables = {"stops": m.stops, "routes": m.routes, "stop_routes": m.stop_routes,
              "data_quality_issues": m.data_quality_issues, "rejected_rows": m.rejected_rows}
    assert set(violations(checks.check_table_contract(tables)).values()) == {0}
    tables["stops"] = m.stops.withColumn("extra", F.lit(1)).drop("stop_name")
    tables["routes"] = m.routes.limit(0)
    v = violations(checks.check_table_contract(tables))
    assert v["stops_contract"] == 2 and v["routes_contract"] == 1


def test_raise_on_errors_only_for_errors(spark):
    warning = spark.createDataFrame([("w", 3, checks.WARNING)], schemas.CHECK_RESULT)
    checks.raise_on_errors(warning)
    with pytest.raises(ValueError, match="e=2"):
        checks.raise_on_errors(warning.unionByName(spark.createDataFrame([("e", 2, checks.ERROR)], schemas.CHECK_RESULT)))


def test_reports_check_catches_a_bad_view(spark):
    from transitlens.plans import jobs
    m = small_model(spark)
    results = jobs.report_results(m)
    assert {k: v for k, v in violations(checks.check_reports(results)).items() if v} == {}
    results["route_pair_common_stop_counts"] = results["route_pair_common_stop_counts"].select(
        F.col("route_2").alias("route_1"), F.col("route_1").alias("route_2"), "common_stop_count")
    routes = results["route_stop_counts"]
    results["top_10_routes"] = routes.unionByName(routes).unionByName(routes)
    bad = {k: v for k, v in violations(checks.check_reports(results)).items() if v}
    assert bad == {"route_pair_common_stop_counts_pair_order": 3, "top_10_routes_key_unique": 8,
                   "top_10_routes_size": 2}
