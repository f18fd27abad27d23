"""Session helpers: the shared checkpoint folder and output locations named by the session's settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from the context or from `spark.checkpoint.dir`.

    Iterative jobs cut their lineage there; it must be a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"No checkpoint folder: set {CHECKPOINT_CONF} to a shared folder before running iterative jobs"
            )
        # A local session runs every task on this machine, so a fresh local folder is shared by all of them.
        configured = tempfile.mkdtemp(prefix="transitlens-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def output_root(spark: SparkSession) -> str:
    """Default folder for job outputs: `spark.transitlens.output.dir`, else a folder in `spark.checkpoint.dir`.

    Both stay the same for every application, so a rerun replaces what an earlier one wrote.
    """
    configured = spark.conf.get("spark.transitlens.output.dir", None)
    if configured:
        return configured
    return os.path.join(os.path.dirname(checkpoint_root(spark).rstrip("/")), "transitlens-output")


def fresh_subdir(root: str, name: str) -> str:
    """A new, unique folder name under `root` for one run's outputs."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write `df` once as Parquet under the checkpoint folder and return (a frame reading it back, its path).

    This cuts the lineage like a checkpoint, but computes the frame only once: the write is the only job,
    and later readers scan the files.
    """
    spark = df.sparkSession
    path = fresh_subdir(os.path.join(checkpoint_root(spark).rstrip("/"), "tables"), label)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_materialized(spark: SparkSession, path: str) -> None:
    """Delete a folder written by `materialize` in this run, once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
