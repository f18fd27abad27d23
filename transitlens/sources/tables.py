"""Typed reads of the Parquet tables a deployment keeps in one folder, one `<name>.parquet` per table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


_SEEN: dict[tuple[str, str], str] = {}


def table_version(spark: SparkSession, path: str) -> str:
    """A text, the same in every session, that changes when any file of the table at `path` is added, removed or replaced.

    On a change Spark is told to forget the table's files and cached rows, so no later read is served from an
    old copy, whoever replaced it.
    """
    jvm, files = spark.sparkContext._jvm, []
    place = jvm.org.apache.hadoop.fs.Path(path)
    listed = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(place, True)
    while listed.hasNext():
        file = listed.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    version, key = hashlib.sha256(repr(sorted(files)).encode()).hexdigest(), (spark.sparkContext.applicationId, path)
    if _SEEN.get(key, version) != version:
        spark.catalog.refreshByPath(path)
    _SEEN[key] = version
    return version


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one table and project it onto its declared schema, so only declared columns are scanned."""
    table_version(spark, table_path(tables_dir, name))
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_stop_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_feed", schemas.RAW_FEED)


def read_arrival_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captures, over enough partitions for every core: parsing their bodies is most of the work."""
    return spread(read_table(spark, tables_dir, "arrival_captures", schemas.ARRIVAL_CAPTURES), "capture_id")


def read_run_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_stages", schemas.RUN_STAGES)


def read_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_metrics", schemas.RUN_METRICS)


def spread(df: DataFrame, key: str) -> DataFrame:
    """`df` over at least as many partitions as the cluster has cores.

    A table stored as one or a few files is read by as many tasks; spreading it by a hash of `key` (so a
    recomputed task gets the same rows) lets every core work on it. A table already split into enough
    partitions is returned as it is, with no shuffle. Only for tables just read: asking a shuffled frame for its
    partitions would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
