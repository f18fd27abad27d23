"""Outputs as stored: damage to them is found, and temporary tables don't stay behind."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from transitlens import schemas
from transitlens.operators import checks, graph, reports
from transitlens.operators.numbering import even_buckets, sequential_ids
from transitlens.plans import queries as q
from transitlens.plans.model import forget_models
from transitlens.session import checkpoint_root
from tests.test_network import small_model


def errors(report) -> dict:
    return {r.check_name: r.violations for r in report.collect() if r.violations and r.severity == checks.ERROR}


def test_damaged_outputs_are_found(spark, small_dir, scratch):
    spark.conf.set("spark.transitlens.output.dir", scratch)
    try:
        assert errors(q.validate_outputs(spark, small_dir)) == {}
        folder = q.job_dir(spark, small_dir)
        twice = spark.createDataFrame([(1, "A", None, None, 0), (1, "B", None, None, 0)], schemas.STOPS)
        twice.write.mode("overwrite").parquet(os.path.join(folder, "tables", "stops.parquet"))
        written = q.model_for(spark, small_dir).derived["written_reports"]
        written[os.path.join(folder, "reports", "never_written")] = 10
        # A stored view with rows that break its rule, made up for the test.
        spark.sql("SELECT 1L AS stop_id, 'A' AS stop_name, 1L AS route_count FROM range(2)").write.mode("overwrite") \
            .option("header", True).csv(os.path.join(folder, "views", "vw_transfer_stops"))
        found = errors(q.validate_outputs(spark, small_dir))
        assert found["stops_id_repeated"] == 1 and found["stop_routes_missing_stop"] > 0
        assert found["never_written_stored"] == 10
        assert found["transfer_stops_threshold"] == 2 and found["transfer_stops_key_unique"] == 1
    finally:
        spark.conf.unset("spark.transitlens.output.dir")
        forget_models()


def test_sparse_ids_share_few_buckets(spark):
    ids = spark.range(4_000).select(F.xxhash64("id").alias("key")).withColumn("one", F.lit(1))
    bucketed = even_buckets(ids, "key", "bucket", rows=500)
    sizes = [r["count"] for r in bucketed.groupBy("bucket").count().collect()]
    assert len(sizes) == 9 and max(sizes) < 600
    numbered = sequential_ids(bucketed, [F.col("key")], [F.col("bucket")], "n").orderBy("key").collect()
    assert [r.n for r in numbered] == list(range(1, 4_001))
    assert even_buckets(ids, "key", "bucket").select("bucket").distinct().count() == 1


def test_components_leave_no_tables(spark):
    def tables() -> set[str]:
        folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "tables")
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    before, m = tables(), small_model(spark)
    components = graph.Components(m.stops, m.stop_routes)
    assert components.table().count() == 4
    components.release()
    assert tables() == before


def test_network_and_routeless_checks_find_faults(spark):
    m = small_model(spark)
    metrics = graph.route_metrics(reports.route_connections(reports.route_pair_common_stop_counts(m.stop_routes)))
    edges = graph.bipartite_edges(m.stop_routes)
    assert errors(checks.check_network(m.stop_routes, edges, m.routes, metrics)) == {}
    broken = metrics.withColumn("total_shared_stop_count", F.lit(0))
    assert errors(checks.check_network(m.stop_routes, edges.where("stop_id != 4"), m.routes, broken)) == {
        "edges_vs_bridge": 1, "nonpositive_route_metrics": 3}
    before = checks.check_routeless_stops(m.stops, m.stop_routes, m.data_quality_issues).first()
    after = checks.check_routeless_stops(m.stops, m.stop_routes.where("stop_id != 4"), m.data_quality_issues).first()
    assert after.routeless_stops == before.routeless_stops + 1 and after.severity == checks.WARNING
