"""Gapless 1..n numbering and dense ranks over a global sort order, without a single-partition window.

Rows are grouped into buckets given by a coarse, monotone prefix of the sort key (for example the source
file, or the record number divided by a bucket width). Rows are numbered inside each bucket by a window
partitioned on the bucket, and each bucket's offset is the sum of the sizes of the buckets before it. Only
the per-bucket counts (one small row per bucket) go through a global window, so no task ever holds more
than one bucket. Every step is a deterministic function of the data, so a recomputed partition (after a
lost executor, or in a second job over the same plan) gets exactly the same numbers. The sort key must be a
total order (unique per row).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def sequential_ids(df: DataFrame, order: list[Column], bucket: list[Column], id_col: str = "id") -> DataFrame:
    """Add `id_col` = 1..n following `order`.

    `bucket` lists non-null expressions that never decrease along `order` (compared ascending, in turn); rows
    with equal bucket values are numbered together, so a bucket should hold a bounded number of rows.
    """
    names = [f"__bucket{i}" for i in range(len(bucket))]
    keyed = df.withColumns({n: c for n, c in zip(names, bucket)})
    sizes = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        *names,
        F.coalesce(
            F.sum("__size").over(Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    within = F.row_number().over(Window.partitionBy(*names).orderBy(*order))
    return (
        keyed.withColumn("__pos", within)
        .join(offsets, names)
        .withColumn(id_col, (F.col("__offset") + F.col("__pos")).cast("long"))
        .drop(*names, "__pos", "__offset")
    )


def width_bucket(c: Column, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """A coarse bucket of a numeric column that never decreases as the column grows: value / width, floored."""
    return F.floor(c.cast("double") / F.lit(float(width))).cast("long")


def even_buckets(df: DataFrame, value_col: str, bucket_col: str, rows: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add `bucket_col`: buckets of about `rows` rows that never decrease as `value_col` grows, however sparse it is.

    Their bounds, one number for each `rows` rows, are taken once and stay fixed in the returned plan, so every
    job over it buckets alike. Repeated values share a bucket.
    """
    cuts = df.count() // rows
    if not cuts:
        return df.withColumn(bucket_col, F.lit(0.0))
    shares = [(k + 1) / (cuts + 1) for k in range(cuts)]
    bounds = df.agg(F.percentile_approx(F.col(value_col).cast("double"), shares, max(10_000, 20 * cuts))).first()[0]
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    return Bucketizer(splits=splits, inputCol=value_col, outputCol=bucket_col).transform(df)


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: the dense rank of `value_col` in descending order (largest is 1, ties share a rank).

    Only the distinct values are ranked, in one window, and sent to every task, since most rows share a few of them.
    `value_col` must be a count: different counts that add up to T are at most the square root of 2T, which is about
    a million for a trillion things counted.
    """
    ranks = df.select(value_col).distinct().select(
        value_col, F.row_number().over(Window.orderBy(F.col(value_col).desc())).cast("long").alias(rank_col)
    )
    return df.join(F.broadcast(ranks), value_col)
