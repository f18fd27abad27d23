"""Keeping stored stops up to date: each new export of the feed changes only what differs from the stored tables.

Stops and their routes are stored in buckets of stop IDs. A refresh compares the new export with the tables, logs what
changed at each stop and rewrites the buckets that hold a change. All others keep their files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import schemas
from transitlens.operators.differences import stop_changes
from transitlens.plans.model import StopModel
from transitlens.session import fresh_subdir
from transitlens.sources.tables import table_path

#: Buckets of a stored table. Tables must be refreshed with as many buckets as they were stored with.
BUCKETS = 64
TABLES = ("stops", "stop_routes")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("stop_id"), F.lit(buckets)).cast("int").alias("bucket")


def _write(rows: DataFrame, path: str, only_buckets_given: bool) -> None:
    rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket") \
        .option("partitionOverwriteMode", "dynamic" if only_buckets_given else "static").parquet(path)


def store_stops(model: StopModel, tables_dir: str, buckets: int = BUCKETS) -> None:
    """Store the stops and the stop-route bridge of a model in full, replacing earlier tables."""
    for name in TABLES:
        _write(getattr(model, name).select("*", _bucket(buckets)), table_path(tables_dir, name), False)


def read_stops(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored stops and stop-route bridge."""
    stops, bridge = (
        spark.read.schema(schemas.MODEL_TABLES[name]).parquet(table_path(tables_dir, name)).select(*schemas.MODEL_TABLES[name].names)
        .where(F.col("stop_id").isNotNull()) for name in TABLES)
    return stops, bridge


def refresh_stops(model: StopModel, tables_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the tables of `store_stops` up to date with a newer model; return the log of changes, see `stop_changes`.

    The log is written first, to a folder of its own under `tables_dir`. A refresh that ended early is mended by
    running it again: the new log then holds the changes that were left. A bucket that loses its last row keeps one
    row without a stop ID in its place, which `read_stops` leaves out.
    """
    spark, m = model.stops.sparkSession, model.persisted()
    log_path = fresh_subdir(os.path.join(tables_dir, "changes"), "refresh")
    stop_changes(*read_stops(spark, tables_dir), m.stops, m.stop_routes).write.parquet(log_path)
    log = spark.read.parquet(log_path)
    touched = log.select(_bucket(buckets)).distinct()
    for name in TABLES:
        rows = getattr(m, name).select("*", _bucket(buckets)).join(touched, "bucket", "left_semi")
        emptied = touched.join(rows, "bucket", "left_anti")
        _write(rows.unionByName(emptied, allowMissingColumns=True), table_path(tables_dir, name), True)
        spark.catalog.refreshByPath(table_path(tables_dir, name))
    if m is not model:
        m.release()
    return log
