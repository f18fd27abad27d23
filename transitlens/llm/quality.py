"""Quality grades by ordinal regression over hashed text features.

One set of weights gives each text a level, and ordered thresholds cut the levels into grades: the chance of
grade k or better is a logistic curve of the level over threshold k (a cumulative-link model). The expected
grade and the chance of reaching a grade then select documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.documents import text_of

FEATURES = 1 << 16

#: Classes of bytes for features of form: letters by case, digits, spaces, line ends, other scripts; each
#: punctuation mark is a class of its own.
_FORMS = np.arange(256)
_FORMS[ord("a"):ord("z") + 1], _FORMS[ord("A"):ord("Z") + 1], _FORMS[ord("0"):ord("9") + 1], _FORMS[128:] = 1, 2, 3, 4


class _Places(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = place = zlib.crc32(word) % FEATURES
        return place


def features(text: bytes, places: _Places) -> tuple[np.ndarray, np.ndarray]:
    """(places, values) of a text: its distinct words, the forms of its characters, and how much it repeats.

    Words and forms carry equal weight in all whatever the length of the text.
    """
    words = text.split()
    distinct = set(words)
    own = np.fromiter(map(places.__getitem__, distinct), np.int64, len(distinct))
    forms = _FORMS[np.frombuffer(text, np.uint8)]
    triples, counts = np.unique((forms[:-2] << 16) + (forms[1:-1] << 8) + forms[2:], return_counts=True)
    n = max(len(words), 1)
    lines = text.split(b"\n")
    shares = {b"\0variety": len(distinct) / n, b"\0again": sum(map(eq, words, words[1:])) / n,
              b"\0lines": len(set(lines)) / len(lines), b"\0size": min(np.log1p(len(words)) / 10, 1.0), b"\0one": 1.0}
    # A share is told by the bin it falls in, so that weights can bend.
    bins = [places[name + b"%d" % int(10 * share)] for name, share in shares.items()]
    return (np.concatenate([own, (triples * 2654435761 & 0xFFFFFFFF) * FEATURES >> 32, bins]),
            np.concatenate([np.full(len(own), 1 / np.sqrt(max(len(own), 1))), 3 * np.sqrt(counts / max(counts.sum(), 1)), np.ones(len(bins))]))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def level(self, text: bytes, places: _Places) -> float:
        at, values = features(text, places)
        return float(self.weights[at] @ values)

    def reaches(self, levels: np.ndarray) -> np.ndarray:
        """Chance of grade 1 or better, 2 or better, ... in columns."""
        return _curve(levels[:, None] - self.thresholds[None, :])


#: What is known without ratings.
EVEN = GradeModel(np.zeros(FEATURES), np.zeros(1))


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 150, rate: float = 0.05,
        decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood by Adam over all rows. Grades are 0, 1, ..., each present up to the largest."""
    at, values = (np.concatenate([r[k] for r in rows]) for k in (0, 1))
    sizes = np.array([len(r[0]) for r in rows])
    row, starts = np.repeat(np.arange(len(rows)), sizes), np.cumsum(sizes) - sizes
    top = int(grades.max())
    shares = np.array([(grades >= k).mean() for k in range(1, top + 1)])
    first = -np.log(shares / np.maximum(1 - shares, 1e-3))
    # Thresholds are a first value and logarithms of gaps, so they stay in order.
    cut = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    w = np.zeros(FEATURES)
    moments = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(top), np.zeros(top)]
    place = np.arange(len(rows))
    for step in range(1, steps + 1):
        gaps = np.exp(cut[1:])
        thresholds = cut[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        level = np.add.reduceat(values * w[at], starts)
        reach = np.column_stack([np.ones(len(rows)), _curve(level[:, None] - thresholds), np.zeros(len(rows))])
        chance = np.maximum(reach[place, grades] - reach[place, grades + 1], 1e-9)
        slope = reach * (1 - reach)
        low, high = slope[place, grades] / chance, slope[place, grades + 1] / chance
        by_level = (high - low) / len(rows)
        by_threshold = np.array([(low * (grades == k) - high * (grades == k - 1)).sum() for k in range(1, top + 1)]) / len(rows)
        tails = np.cumsum(by_threshold[::-1])[::-1]
        slopes = (np.bincount(at, values * by_level[row], FEATURES) + decay * w, np.concatenate([tails[:1], tails[1:] * gaps]))
        for k, (value, g) in enumerate(zip((w, cut), slopes, strict=True)):
            mean, square = moments[2 * k], moments[2 * k + 1]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            value -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return GradeModel(w, cut[0] + np.concatenate([[0.0], np.cumsum(np.exp(cut[1:]))]))


def train(docs: DataFrame, grades: DataFrame, most_per_grade: int = 3_000) -> GradeModel:
    """Fits the model on about `most_per_grade` rated documents of each grade, chosen by hash of their id.

    `grades` has doc_id and grade (0, 1, ...); rows without either are left out. Only hashed features of that
    bounded sample reach the driver. Without rated documents of at least two grades, as in an empty table, nothing
    can be learnt, and the model gives every text an even chance.
    """
    rated = grades.where("doc_id IS NOT NULL AND grade >= 0").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    sizes = {r["grade"]: r["count"] for r in rated.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        return EVEN
    rank = {grade: k for k, grade in enumerate(sorted(sizes))}
    share = F.lit(0.0)
    for grade, n in sizes.items():
        share = F.when(F.col("grade") == grade, F.lit(min(1.0, most_per_grade / n))).otherwise(share)
    chosen = rated.where(F.pmod(F.xxhash64("doc_id", F.lit("graded")), F.lit(1 << 20)) < share * (1 << 20))

    def hashed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = _Places()
        for frame in frames:
            found = [features(text, places) for text in frame["text"]]
            yield pd.DataFrame({"grade": frame["grade"], "at": [a.astype(np.int32) for a, _ in found],
                                "values": [v.astype(np.float32) for _, v in found]})

    # `chosen` has at most about most_per_grade short rows for each grade, so it fits into every executor.
    sample = docs.select("doc_id", text_of().cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id") \
        .select("text", "grade").mapInPandas(hashed, "grade int, at array<int>, values array<float>").toPandas()
    if sample["grade"].nunique() < 2:
        return EVEN
    present = {grade: k for k, grade in enumerate(g for g in rank if g in set(sample["grade"]))}
    return fit(list(zip(sample["at"], sample["values"], strict=True)), sample["grade"].map(present).to_numpy())


def expected_grades(docs: DataFrame, model: GradeModel, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """(doc_id, expected_grade, chance, kept) for every row.

    `chance` is that of `least_grade` or better, and documents with at least `least_chance` are kept. Null texts
    count as empty; an empty text has a level like any other. Repeated rows are graded alike; no rows give none.
    """
    def graded(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = _Places()
        for frame in frames:
            reach = model.reaches(np.array([model.level(text, places) for text in frame["text"]], float))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "expected_grade": reach.sum(axis=1), "chance": reach[:, least_grade - 1]})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_of().cast("binary").alias("text"))
    return rows.mapInPandas(graded, "doc_id string, expected_grade double, chance double").select(
        F.col("doc_id").cast("long").alias("doc_id"), "expected_grade", "chance", (F.col("chance") >= least_chance).alias("kept"))
