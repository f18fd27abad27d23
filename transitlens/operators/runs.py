"""Reports over the job run log: stage timings and agreement of repeated runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_timing_summary(stages: DataFrame) -> DataFrame:
    """Per harness and stage: successful runs and mean/min/max duration; plus the harness total of means."""
    ok = stages.dropDuplicates().where((F.col("status") == "success") & F.col("duration_seconds").isNotNull())
    per_stage = ok.groupBy("harness", "stage_name").agg(
        F.count_distinct("run_id").cast("long").alias("runs"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )
    totals = per_stage.groupBy("harness").agg(F.sum("mean_seconds").alias("total_mean_seconds"))
    return per_stage.join(totals, "harness").select(
        "harness", "stage_name", "runs", "mean_seconds", "min_seconds", "max_seconds", "total_mean_seconds"
    ).orderBy("harness", "stage_name")


def successful_runs(stages: DataFrame) -> DataFrame:
    """(run_id, input_file) of runs with at least one stage row and no failed stage."""
    return stages.groupBy("run_id").agg(
        F.min("input_file").alias("input_file"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    ).where(F.col("failed") == 0).select("run_id", "input_file")


def compare_runs(stages: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per input file and metric, how many successful runs reported it and whether they agree."""
    reported = metrics.dropDuplicates(["run_id", "metric"]).join(successful_runs(stages), "run_id")
    return reported.groupBy("input_file", "metric").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_distinct("value").cast("long").alias("distinct_values"),
        F.min("value").cast("long").alias("min_value"),
        F.max("value").cast("long").alias("max_value"),
    ).withColumn("consistent", F.col("distinct_values") == 1).orderBy("input_file", "metric")


