"""Mixing sources to target weights: how often each document is repeated so that sources reach their shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.documents import WORD, text_of
from transitlens.session import materialize


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """`sources` (one row per source) with `weight`: the given weights in turn, by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double"))


def share_out(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """Targets that share `total` by weight, none above `most` times its source's size.

    What a full source can't take is shared again among the others by weight. Sources fill up in the order of
    size over weight, so the level at which the rest is shared follows from running sums in that order. The
    windows run over one row per source, not over documents.
    """
    fill = Window.orderBy(F.col("_full_at"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sources.withColumn("_most", most * F.col("source_size"))
        .withColumn("_full_at", F.when(F.col("weight") > 0, F.col("_most") / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("_left", total - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        # The first source that stays below its limit at the level of those not yet full sets the level.
        .withColumn("_level", F.when(
            (F.col("_weights") > 0) & (F.col("_full_at") * F.col("_weights") >= F.col("_left")),
            F.try_divide(F.col("_left"), F.col("_weights"))))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_most"), F.coalesce(F.col("weight") * F.col("_level"), F.col("_most"))))
        .drop("_most", "_full_at", "_left", "_weights", "_level")
    )


def _draw(seed: Column | int) -> Column:
    """A number in [0, 1) that depends on the document and the seed only."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("copy"), seed), 11) / float(1 << 53)


def _copies() -> Column:
    whole = F.floor("rate")
    return (whole + F.when(_draw(F.col("seed")) < F.col("rate") - whole, F.lit(1)).otherwise(F.lit(0))).cast("int")


def _sizes(docs: DataFrame) -> DataFrame:
    return materialize(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"),
    ), "document-sizes")[0]


def source_plan(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), budget: float = 1.5,
                most: float = 2.0, draws: int = 64) -> DataFrame:
    """One row per source: (source, source_size, target, rate, seed), from (doc_id, source, size).

    All sources together get `budget` times all words. Of `draws` seeds a source uses the one whose draw comes
    closest to its target; the choice depends on the data alone, so reruns agree.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = budget * F.sum("source_size").over(Window.partitionBy())
    rates = share_out(cycled_weights(totals, weights), total, most).select(
        "source", "source_size", "target",
        F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)).alias("rate"))
    rates, _ = materialize(rates, "source-rates")

    whole = F.floor("rate")
    extra = [F.sum(F.when(_draw(k) < F.col("rate") - whole, F.col("size")).otherwise(F.lit(0))).alias(f"extra{k}")
             for k in range(draws)]
    drawn = sizes.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))) \
        .groupBy("r.source", "source_size", "target", "rate").agg(*extra)
    off = [F.struct(F.abs(F.col(f"extra{k}") + whole * F.col("source_size") - F.col("target")).alias("off"),
                    F.lit(k).alias("seed")) for k in range(draws)]
    plan = drawn.select("source", "source_size", "target", "rate", F.array_min(F.array(*off))["seed"].alias("seed"))
    return materialize(plan, "source-plan")[0]


def repetitions(docs: DataFrame, **options) -> DataFrame:
    """One row per document: (doc_id, source, size, source_size, target, rate, copies).

    Sizes are counted in words (runs without ASCII white space). A document of a source with repetition rate
    r is taken floor(r) times, plus once more with the probability of r's fraction, decided by a hash of its
    id and the source's seed (see `source_plan` for the options).

    Null texts have size 0, a null source is a source of its own, and a source without words has target and
    rate 0. Rows with the same id share their draw. An empty table gives no rows.
    """
    sizes = _sizes(docs)
    return sizes.alias("d").join(source_plan(sizes, **options).alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))) \
        .select("doc_id", "d.source", "size", "source_size", "target", "rate", _copies().alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of `docs` with all their columns, each as often as `repetitions` says.

    Only the plan, one row per source, is joined, so documents aren't shuffled.
    """
    plan = source_plan(_sizes(docs), **options).select(F.struct("*").alias("plan"))
    rows = docs.select(F.struct("*").alias("row"))
    source = F.col("row.source").cast("string")
    return rows.join(plan, source.eqNullSafe(F.col("plan.source"))) \
        .select("row", F.col("row.doc_id").alias("doc_id"), "plan.rate", "plan.seed") \
        .select("row", _copies().alias("copies")).where(F.col("copies") > 0) \
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
