"""Combining one-row aggregates into a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """One row holding the columns of several one-row frames (global aggregates), in order.

    Each frame runs once, as a scalar subquery returning its row packed in a struct, so no join of any kind
    is planned between them.
    """
    spark = frames[0].sparkSession
    packed = [f.select(F.struct(*f.columns).alias("r")).scalar().alias(f"_p{i}") for i, f in enumerate(frames)]
    return spark.range(1).select(*packed).select(
        *[F.col(f"_p{i}.{c}").alias(c) for i, f in enumerate(frames) for c in f.columns])
