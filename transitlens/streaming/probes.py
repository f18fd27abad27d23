"""Streaming profile of captured arrivals responses into an append-only table of probe records.

Captures arrive as Parquet files in a landing folder and are processed in micro-batches. A batch keeps one row
per capture_id, drops captures already stored and appends the profiled rest to a table partitioned by capture
date. No capture is ever dropped for being late: instead of a watermark, the check against stored captures
reads only the capture dates present in the batch, which keeps the cost of a batch bounded by the days it
spans, not by the table.

A batch's output becomes visible when its write job commits. A batch replayed after a failure or restart
(the query checkpoint replays any batch not yet marked done) finds whatever it stored before and appends only
the rest, so every capture lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens import schemas
from transitlens.operators.responses import probe_records

PROBE_COLUMNS = [f.name for f in schemas.PROBE_RECORD.fields]


def _capture_date() -> Column:
    """The UTC day of a capture, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("timestamp_utc") / 86_400).cast("int"))


def read_stored(spark: SparkSession, table_dir: str, key: str, values: list, schema: str) -> DataFrame | None:
    """The rows of a table partitioned by `key` with one of these values; only their folders are listed and read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = [f"{table_dir}/{key}={v}" for v in values]
    there = [f for f in folders if (p := jvm.org.apache.hadoop.fs.Path(f)).getFileSystem(conf).exists(p)]
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*there) if there else None


def append_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Append the probe records of one micro-batch's new captures to the table at `table_dir`.

    `batch_id` is not needed for correctness: a replayed batch finds its own earlier rows among the stored
    captures and appends only what is still missing.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        _append_new(spark, batch.dropDuplicates(["capture_id"]).withColumn("capture_date", _capture_date()), table_dir)
    finally:
        batch.unpersist()


def _append_new(spark: SparkSession, rows: DataFrame, table_dir: str) -> None:
    # The calendar days a batch spans: a handful of values however many captures the batch holds.
    dates = [r[0] for r in rows.select("capture_date").distinct().collect()]
    stored = read_stored(spark, table_dir, "capture_date", dates, "capture_id long, capture_date date")
    if stored is not None:
        rows = rows.join(stored, ["capture_date", "capture_id"], "left_anti")
    out = probe_records(rows.drop("capture_date")).withColumn("capture_date", _capture_date())
    out.write.mode("append").partitionBy("capture_date").parquet(table_dir)


def start_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, handle: Callable[[DataFrame, int], None],
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from `checkpoint_dir`) a stream that gives the captures in `landing_dir` to `handle`.

    With `available_now` the query processes every file present at start in batches of `files_per_batch`
    files (default: all that are there), then stops; otherwise it keeps polling the landing folder.
    """
    source = spark.readStream.schema(schemas.ARRIVAL_CAPTURES).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    writer = source.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_probe_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from `checkpoint_dir`) the stream from `landing_dir` into the table at `table_dir`."""
    return start_stream(spark, landing_dir, checkpoint_dir, lambda df, batch_id: append_batch(df, batch_id, table_dir),
                        files_per_batch, available_now)


def read_probe_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The probe records stored so far, one row per capture."""
    return spark.read.parquet(table_dir).select(*PROBE_COLUMNS)
