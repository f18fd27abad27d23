"""Ranked lexical search the other way round: the items searched for are indexed, and the documents stream by.

The terms of all items form one small inverted index, which every task gets. A document's term counts pass through
it once and raise the scores of the items that share a term. Each task keeps the best documents of every item so
far, and these short lists are merged at the end, so nothing but term counts and short lists ever moves.

A term is a longest run of letters, digits and non-ASCII characters, with only A to Z lower-cased. A term counts
once for an item, with a weight that falls with the number of documents holding it; its count in a document
saturates, sooner in documents shorter than the average.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.documents import text_of
from transitlens.session import materialize, remove_materialized

#: Terms in lower-cased UTF-8: every byte of a non-ASCII character is 0x80 or more.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Stands for a missing id inside arrays, and sorts last.
NO_ID = (1 << 63) - 1
#: Cells (documents times items) scored at once.
CELLS = 2_000_000


@dataclass(frozen=True)
class ItemIndex:
    """Which items hold a term: those of term t are items[starts[t]:starts[t + 1]]."""

    ids: list[int | None]
    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[tuple[int | None, str | None]]) -> ItemIndex:
        ids: dict[int | None, int] = {}
        holders: dict[bytes, dict[int, None]] = {}
        for item_id, text in texts:
            item = ids.setdefault(item_id, len(ids))
            for term in TERM.findall((text or "").encode().lower()):
                holders.setdefault(term, {})[item] = None
        sizes = [len(found) for found in holders.values()]
        return cls(list(ids), {term: k for k, term in enumerate(holders)}, np.cumsum([0, *sizes]),
                   np.array([item for found in holders.values() for item in found], np.int64))


def term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """(doc_id, size, terms, counts): all terms of a document, and how often it holds those of the index.

    Documents without any term are left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    known = index.terms

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns, strict=True):
                found = TERM.findall(text.as_buffer().to_pybytes().lower())
                if found:
                    held = np.array([known[term] for term in found if term in known], np.int32)
                    rows.append((doc_id.as_py(), len(found), *np.unique(held, return_counts=True)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), text_of().cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, size long, terms array<int>, counts array<int>")


class Shortlists:
    """The `k` best documents of every item so far; of equal scores the smaller ids."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.score = self.doc = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """`scores` has a row for each of `docs` and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        item, score, doc = (np.concatenate(x) for x in (
            (self.item, item), (self.score, scores[row, item]), (self.doc, docs[row])))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.score, self.doc = (x[place < self.k] for x in (item, score[order], doc[order]))
        last = place == self.k - 1
        self.least[item[last]] = score[order][last]


def best_documents(counts: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best `k` documents of every item, of those in its part of `counts`."""
    totals = counts.agg(F.count(F.lit(1)), F.sum("size")).first()
    # At most one row for each term of the index.
    held = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(index.terms))], np.int64)
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
    at_once = max(1, CELLS // max(1, len(index.ids)))

    def score(part: pa.RecordBatch) -> np.ndarray:
        scores = np.zeros((part.num_rows, len(index.ids)), np.int64)
        term, count = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
        row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
        size = 10 + 90 * part.column("size").to_numpy() * totals[0] // totals[1]
        gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * size[row]))
        holders = index.starts[term + 1] - index.starts[term]
        first = np.repeat(index.starts[term] - np.cumsum(holders) + holders, holders)
        np.add.at(scores, (np.repeat(row, holders), index.items[first + np.arange(len(first))]), np.repeat(gain, holders))
        return scores

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Shortlists(len(index.ids), k)
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                best.add(score(part), part.column("doc_id").fill_null(NO_ID).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([index.ids[i] for i in best.item], pa.int64()), pa.array(best.doc), pa.array(best.score)],
                                         schema=schema)

    return counts.mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, index_bytes: int = 32_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` documents that match each item best, among those above 0.

    `docs` has doc_id and text, `items` item_id and text. Equal scores come by ascending doc_id, a missing one last.
    A null text has no terms; items without a match, and empty tables, give no rows. Rows of `items` with one id,
    null included, are one item with the terms of all; repeated documents count as often as they appear.

    Items are indexed in groups of about `index_bytes` of text, which bounds what every task gets; the documents
    are read once for each group.
    """
    own = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    groups = 1 + (own.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // index_bytes
    found = []
    for group in range(groups):
        index = ItemIndex.of(own.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator())
        counts, path = materialize(term_counts(docs, index), "term-counts")
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = best_documents(counts, index, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(materialize(ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"), "best-documents")[0])
        remove_materialized(docs.sparkSession, path)
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole
