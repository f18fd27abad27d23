"""Joins with one row per key that stay even when a few keys hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that go to one task.
ROWS_PER_TASK = 100_000


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner", most: int = ROWS_PER_TASK) -> DataFrame:
    """Join `rows` with `per_key`, which has one row per key and how many of `rows` have it in the column `n`.

    Keys with more than `most` rows are dealt over several tasks, each with a copy of the key's row. Every task gets
    the list of these keys: there is at most one for each `most` rows of the table.
    """
    shares = F.ceil(F.col("n") / most)
    busy = per_key.where(F.col("n") > most).select(key, shares.alias("_shares"))
    dealt = rows.join(F.broadcast(busy), key, "left") \
        .withColumn("_share", F.pmod(F.xxhash64(*rows.columns), F.coalesce("_shares", F.lit(1)))).drop("_shares")
    copies = per_key.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop("n")
    return dealt.join(copies, [key, "_share"], how).drop("_share")
