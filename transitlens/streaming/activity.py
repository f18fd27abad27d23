"""Hourly activity of each route, kept up to date while captures arrive.

The stream keeps the sightings of every capture in a table partitioned by day, and the figures in a second one.
A batch adds its new sightings and then counts its days again from all that is stored, so exact distinct counts stay
right however late a capture comes. A batch that is repeated after a failure finds its captures stored, adds nothing,
and counts the same days again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens.operators.arrivals import arrivals, parsed_answers
from transitlens.streaming.probes import read_stored, start_stream

_SIGHTING = "day long, hour long, capture_id long, route_number long, bus_id long, arrivals long"

#: About how many sightings one task counts, however many the days of a batch hold.
SIGHTINGS_PER_TASK = 250_000


def hourly_figures(sightings: DataFrame, per_task: int = SIGHTINGS_PER_TASK) -> DataFrame:
    """(day, hour, route_number, captures, arrivals, buses) of stored sightings.

    They are dealt out by hour and route before anything is counted, over more tasks the more there are. Counting
    distinct values first where the files are read would keep all of a file's captures and buses in a task's memory.
    Captures and buses are counted apart, as Spark would deal all rows out again to count both at once.
    """
    tasks = max(sightings.sparkSession.sparkContext.defaultParallelism, -(-sightings.count() // per_task))
    per_hour = sightings.repartition(tasks, "hour", "route_number").groupBy("day", "hour", "route_number")
    none = F.lit(0).cast("long")
    captures = per_hour.agg(F.count_distinct("capture_id").alias("captures"), F.sum("arrivals").alias("arrivals")).withColumn("buses", none)
    buses = per_hour.agg(F.count_distinct("bus_id").alias("buses")).withColumns({"captures": none, "arrivals": none})
    return captures.unionByName(buses).groupBy("day", "hour", "route_number").agg(*[F.sum(n).alias(n) for n in ("captures", "arrivals", "buses")])


def update_activity(batch: DataFrame, batch_id: int, sightings_dir: str, table_dir: str) -> None:
    """Add the sightings of one micro-batch and replace the figures of its days."""
    spark = batch.sparkSession
    hour = F.floor(F.unix_seconds("timestamp_utc") / 3600)
    seen = arrivals(parsed_answers(batch)).where(F.col("route_number").isNotNull()) \
        .groupBy(F.floor(hour / 24).alias("day"), hour.alias("hour"), "capture_id", "route_number", "bus_id") \
        .agg(F.count(F.lit(1)).alias("arrivals")).persist()
    try:
        # The days a batch spans: a handful of values however many captures it holds.
        days = [r.day for r in seen.select("day").distinct().collect()]
        stored = read_stored(spark, sightings_dir, "day", days, _SIGHTING)
        new = seen if stored is None else seen.join(stored.select("day", "capture_id").distinct(), ["day", "capture_id"], "left_anti")
        # Rows of a day go to one task, or a few if there are very many, so that a day gets few files.
        new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(sightings_dir)
        stored = read_stored(spark, sightings_dir, "day", days, _SIGHTING)
        if stored is not None:
            hourly_figures(stored).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_dir)
    finally:
        seen.unpersist()


def start_activity_stream(spark: SparkSession, landing_dir: str, sightings_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from `checkpoint_dir`) the stream from `landing_dir` into the table at `table_dir`."""
    return start_stream(spark, landing_dir, checkpoint_dir, lambda df, batch_id: update_activity(df, batch_id, sightings_dir, table_dir),
                        files_per_batch, available_now)


def read_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """(hour_start, route_number, captures, arrivals, buses) as stored so far; hours are in UTC."""
    table = spark.read.schema("hour long, route_number long, captures long, arrivals long, buses long").parquet(table_dir)
    return table.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "route_number", "captures", "arrivals", "buses")
