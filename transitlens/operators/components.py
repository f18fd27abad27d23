"""Connected components of an edge list, by alternating large-star and small-star rounds.

The rounds follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every round is one
written table of edges in the shared checkpoint folder, so lineage stays short and a lost executor costs the
current round only. A round's table is removed once the next one is written. The neighbours of a hub are dealt over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.spread import join_spread
from transitlens.session import materialize, remove_materialized


def _oriented(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as (u, v) with u > v, self-loops dropped; repeats kept."""
    return edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col("u") != F.col("v"))


def _large_star(e: DataFrame) -> DataFrame:
    """Large-star step. Its output may repeat an edge (at most two rows per input edge); the small-star step
    that always follows removes repeats, so no separate shuffle is spent on them here."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    linked = join_spread(both, smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _oriented(linked, "a", "b")


def _small_star(e: DataFrame) -> DataFrame:
    smallest = e.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    neighbours = join_spread(e, smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _oriented(neighbours.unionByName(own), "a", "b").distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node points to exactly one parent and no parent has a parent of its own."""
    several = e.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("u")
    chained = e.select("v").join(e.select(F.col("u").alias("v")), "v", "left_semi").select(F.col("v").alias("u"))
    # One counting job; a limit-based emptiness test would scan partitions in growing batches of jobs.
    return several.unionByName(chained).count() == 0


def component_roots(edges: DataFrame, a: str, b: str, max_rounds: int | None = None,
                    written: list[str] | None = None) -> DataFrame:
    """(node, root) for every node that has an edge to another node and isn't its component's smallest node.

    `root` is the smallest node of the component in the order of the column's type. Rounds run until the
    edges form a star forest (the steps provably get there); `max_rounds`, when given, turns a longer run
    into an error. Edges with a null end are ignored. The result reads one table in the checkpoint folder, whose
    path is added to `written` for callers that remove it after use.
    """
    spark = edges.sparkSession
    stars, path = materialize(_oriented(edges, a, b).distinct(), "component-edges")
    rounds = 0
    while not _is_star_forest(stars):
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        stars, next_path = materialize(_small_star(_large_star(stars)), "component-edges")
        remove_materialized(spark, path)
        path = next_path
        rounds += 1
    if written is not None:
        written.append(path)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
