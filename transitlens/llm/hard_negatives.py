"""Hard negatives for training embeddings: rows of another label that score almost as high as an anchor's own.

Vectors are searched column by column, as in BOND (de Vries et al., 2002). Each anchor reads the dimensions in the
order of its own largest components. After a few of them, the smallest and largest values that the remaining
dimensions hold in a block bound what they can still add to a row's score, and rows that can no longer matter are
struck off the candidates. Whatever is left at the end has its exact score.

All rows are dealt into blocks and all anchors into sets, and every set meets every block in a task of its own.
Tasks return only the best rows of their block, which are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.documents import partitions
from transitlens.session import materialize

#: Dimensions read between two looks at the bounds.
STEP = 8


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with every component x as floor(scale * x).

    Rows with a null id, label or vector, or a component that is null or not finite, are left out. Of rows that
    share an id, the one with the smallest label, then the smallest vector, stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite) \
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")) \
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row")) \
        .select("vec_id", "row.*")


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; vectors shorter than the longest are filled up with zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy()
    flat = vectors.combine_chunks().flatten().to_numpy()
    width = lengths.max(initial=0)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    filled = np.zeros((len(lengths), width), np.int64)
    filled[np.arange(width) < lengths[:, None]] = flat
    return filled


def vertical_scan(columns: np.ndarray, query: np.ndarray, matters: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of the rows that still matter once their inner products with `query` are exact.

    `columns` has a row for each dimension. `matters` gets the least and the most that each candidate's score can
    be, and says which ones to keep.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.stack([columns.min(axis=1), columns.max(axis=1)]) * query
    # What the dimensions from each place in the order on can add, at least and at most.
    least, most = (np.append(np.cumsum(x[order][::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
    place, score = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype)
    alive, term = np.ones(len(place), bool), np.empty_like(score)
    for at in range(0, max(len(order), 1), STEP):
        for dimension in order[at:at + STEP]:
            np.multiply(columns[dimension], query[dimension], out=term)
            score += term
        done = min(at + STEP, len(order))
        alive &= matters(score + least[done], score + most[done])
        if done < len(order) and 2 * np.count_nonzero(alive) < len(alive):
            columns, place, score = columns[:, alive], place[alive], score[alive]
            alive, term = np.ones(len(place), bool), np.empty_like(score)
    return place[alive], score[alive].astype(np.int64)


def highest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` highest scores; of equal ones the smaller ids."""
    return np.lexsort((ids, -scores))[:k]


class Block:
    """A block of rows and a set of anchors, with numbers of a kind that keeps their scores exact."""

    def __init__(self, rows: pa.Table, anchors: pa.Table):
        vectors, queries = matrix(rows["vector"]), matrix(anchors["vector"])
        width = max(vectors.shape[1], queries.shape[1])
        vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
        size = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(width, 1)
        kind = np.float64 if size * 100 < 1 << 53 else np.int64
        order = np.argsort(rows["label"].to_numpy(), kind="stable")
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.columns, self.queries = np.ascontiguousarray(vectors[order].T.astype(kind)), queries.astype(kind)
        self.anchors = list(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), self.queries, strict=True))

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def positives_in(block: Block, k: int) -> Iterator[tuple[int, int, int]]:
    """(anchor_id, positive_id, positive_score): the `k` highest rows of an anchor's label in the block."""
    for anchor_id, label, query in block.anchors:
        own = block.same_label(label)
        # The anchor itself may be among them.
        wanted = min(k + 1, own.stop - own.start)
        if wanted:
            at, scores = vertical_scan(block.columns[:, own], query, lambda least, most: most >= np.partition(least, -wanted)[-wanted])
            ids = block.ids[own][at]
            ids, scores = ids[ids != anchor_id], scores[ids != anchor_id]
            yield from ((anchor_id, int(ids[i]), int(scores[i])) for i in highest(ids, scores, k))


def negatives_in(block: Block, positives: list[list[dict]], k: int, low: int, high: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor_id, positive_id, positive_score, negative_id, negative_score): the `k` highest rows of other labels
    in the block that score `low` to `high` percent of a positive."""
    for (anchor_id, label, query), own in zip(block.anchors, positives, strict=True):
        windows = [(p["score"] * low, p["score"] * high, p) for p in own if p["score"] >= 0]
        if not windows:
            continue
        floor, ceiling = min(w[0] for w in windows), max(w[1] for w in windows)
        at, scores = vertical_scan(block.columns, query, lambda least, most: (100 * most >= floor) & (100 * least <= ceiling))
        other = block.labels[at] != label
        ids, scores = block.ids[at][other], scores[other]
        for lowest, largest, positive in windows:
            inside = np.flatnonzero((100 * scores >= lowest) & (100 * scores <= largest))
            for i in inside[highest(ids[inside], scores[inside], k)]:
                yield anchor_id, positive["id"], positive["score"], int(ids[i]), int(scores[i])


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   block_rows: int = 16_384, set_anchors: int = 4_096) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` has vec_id, label (whole numbers) and embedding; `is_anchor` chooses the anchors by vec_id. A score is
    the inner product of two vectors as `whole_vectors` gives them, and must fit 64 bits. An anchor's positives are
    the `positives` highest other rows of its label; each gets the `negatives` highest rows of other labels that
    score `low` to `high` percent of it. Equal scores come by smaller vec_id. Missing dimensions count as zero.
    An anchor without positives, a positive without negatives, and an empty table give no rows.
    """
    spark = rows.sparkSession
    vectors, path = materialize(whole_vectors(rows), "whole-vectors")
    anchors = spark.read.parquet(path).where(is_anchor)
    blocks = max(partitions(spark), -(-vectors.count() // block_rows))
    sets = max(1, -(-anchors.count() // set_anchors))
    # Every set meets every block: rows are copied for each set, and the few anchors for each block.
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
        .withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(sets - 1)))).groupBy("set", "block")

    def meet(asked: DataFrame, find: Callable[[Block, pa.Table], Iterator[tuple]], schema: str, kept: list[str]) -> DataFrame:
        def search(block: pa.Table, asking: pa.Table) -> pa.Table:
            found = find(Block(block, asking), asking) if block.num_rows and asking.num_rows else ()
            columns = zip(*found, strict=True)
            return pa.table([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * len(kept), names=kept)

        sent = asked.withColumn("set", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(sets)).cast("int")) \
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("set", "block")
        return dealt.cogroup(sent).applyInArrow(search, schema)

    def first(found: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{other}_score"), f"{other}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    near = meet(anchors, lambda block, _: positives_in(block, positives), "anchor_id long, positive_id long, positive_score long", names[:3])
    own = first(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")) \
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    hard = meet(anchors.join(own, "vec_id"),
                lambda block, asking: negatives_in(block, asking["positives"].to_pylist(), negatives, low, high),
                ", ".join(f"{n} long" for n in names), names)
    return first(hard, ["anchor_id", "positive_id"], "negative", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
