"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts and digits or symbols that stand for letters become
plain letters. The lexicon holds word beginnings and whole words that toxic texts use far more often per word
than clean ones, each with the logarithm of that ratio as its weight. Longer entries win over shorter ones, and
entries of weight zero are exceptions: words and two-word phrases that hold a lexicon entry and are common in
clean texts. A logistic curve over the summed weight of the hits and the length of the text gives the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.documents import text_of

#: Letters of other scripts that look like Latin ones, and digits used in their place.
LOOKALIKES = str.maketrans(
    "аеорсухіѕјкмтнвαοερικντυ" "0134578",
    "aeopcyxisjkmthbaoepikvtu" "oieastb",
)
#: Symbols that stand for letters inside a word.
SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "l"}
INVISIBLE = dict.fromkeys(map(ord, "­​‌‍⁠﻿"))

_symbol = re.compile(r"(?<=\w)[@$!|]+(?=\w)")
_word = re.compile(r"[^\W_]+")
#: Latin letters with accents beyond Latin-1, and accents that stand on no such letter.
_accented, _mark = re.compile("[\u0100-\u024f\u1e00-\u1eff]"), re.compile("[\u0300-\u036f]+")


def words_of(text: str) -> list[str]:
    """Lower-case words of the folded text.

    Styled and wide letters become plain ones, and letters lose rare accents. Those of western languages stay, as
    they tell words apart.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text.translate(INVISIBLE))
        text = _mark.sub("", _accented.sub(lambda m: unicodedata.normalize("NFD", m[0])[0], text))
    text = text.lower().translate(LOOKALIKES)
    if "@" in text or "$" in text or "!" in text or "|" in text:
        text = _symbol.sub(lambda m: "".join(SYMBOLS[c] for c in m[0]), text)
    return _word.findall(text)


@dataclass(frozen=True)
class ToxicityModel:
    """`entries` maps " begin", " word " or " two words " to a weight; 0 makes an exception."""

    entries: dict[str, float]
    bias: float
    per_weight: float
    per_word: float

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        if not self.entries:
            return None
        found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton | None, words: list[str]) -> dict[int, float]:
    """Weight of each hit by the place where its word starts; exceptions cover the words they span."""
    if automaton is None or not words:
        return {}
    longest: dict[int, tuple[int, float]] = {}
    for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
        start = end - length + 1
        if length > longest.get(start, (0,))[0]:
            longest[start] = (length, weight)
    covered = [(start, start + length - 1) for start, (length, weight) in longest.items() if not weight]
    return {start: weight for start, (_, weight) in longest.items()
            if weight and not any(a <= start < b for a, b in covered)}


def _features(automaton, texts: Iterable[str]) -> np.ndarray:
    rows = []
    for text in texts:
        words = words_of(text)
        rows.append((sum(hits(automaton, words).values()), len(words)))
    return np.array(rows, float).reshape(-1, 2)


def _entries_of(words: list[str]) -> Counter:
    """How often each word beginning of 4 to 8 letters and each whole word occurs."""
    found: Counter = Counter()
    for word, n in Counter(words).items():
        found[f" {word} "] += n
        for k in range(4, min(8, len(word)) + 1):
            found[f" {word[:k]}"] += n
    return found


def _counted(per_text) -> callable:
    """A map over (text, toxic) that sums what `per_text(words)` counts: per entry, texts and uses by label."""
    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, list[int]] = {}
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                for entry, n in per_text(words_of(text)).items():
                    row = sums.setdefault(entry, [0, 0, 0, 0])
                    row[2 * toxic] += 1
                    row[2 * toxic + 1] += n
        rows = [(entry, *row) for entry, row in sums.items()]
        yield pd.DataFrame(rows, columns=["entry", "clean_texts", "clean_uses", "toxic_texts", "toxic_uses"])

    return count


_COUNTS = "entry string, clean_texts long, clean_uses long, toxic_texts long, toxic_uses long"


def _sums(sample: DataFrame, per_text) -> DataFrame:
    return sample.mapInPandas(_counted(per_text), _COUNTS).groupBy("entry") \
        .agg(*[F.sum(c).alias(c) for c in ("clean_texts", "clean_uses", "toxic_texts", "toxic_uses")])


def labelled_sample(docs: DataFrame, labels: DataFrame, most_per_label: int) -> DataFrame:
    """(text, toxic, share): about `most_per_label` texts of each label, repeats removed, chosen by hash.

    `share` is the part of the label's rows that the sample holds. `labels` has doc_id and toxic (0 or 1);
    rows without either are left out.
    """
    rated = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in rated.groupBy("toxic").count().collect()}
    share = {k: min(1.0, most_per_label / n) for k, n in sizes.items()}
    kept = F.lit(0.0)
    for label, part in share.items():
        kept = F.when(F.col("toxic") == label, F.lit(part)).otherwise(kept)
    chosen = rated.withColumn("share", kept) \
        .where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    # At most about 2 * most_per_label short rows, so they fit into every executor.
    return docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id") \
        .dropDuplicates(["text"]).select("text", "toxic", "share")


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3, steps: int = 60) -> np.ndarray:
    """Weighted logistic regression by damped Newton steps."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    weight = weight / weight.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w * (np.arange(len(w)) > 0)
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    return w


def train(docs: DataFrame, labels: DataFrame, most_per_label: int = 5_000, most_entries: int = 20_000,
          least_texts: int = 3, least_ratio: float = 6.0) -> ToxicityModel:
    """Learns the lexicon, its exceptions and the score curve from labelled documents.

    An entry needs `least_texts` toxic texts, more than chance would give it, and must be `least_ratio` times as
    frequent per word in toxic texts as in clean ones. Without toxic or clean examples the model has no entries and scores every text
    with the share of toxic labels.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, most_per_label).repartition(spark.sparkContext.defaultParallelism).persist()
    try:
        size = {r["toxic"]: r for r in sample.groupBy("toxic").agg(
            F.count(F.lit(1)).alias("texts"), F.first("share").alias("share"), F.sum(F.size(F.split("text", r"\s+"))).alias("words")).collect()}
        if len(size) < 2:
            return ToxicityModel({}, 30.0 if 1 in size else -30.0, 0.0, 0.0)
        toxic_words, clean_words = size[1]["words"], size[0]["words"]
        log_ratio = F.log((F.col("toxic_uses") + 0.5) / toxic_words) - F.log((F.col("clean_uses") + 0.5) / clean_words)
        # How far the entry's texts are from being toxic as often as all texts: G, a likelihood ratio. The bar rises
        # with the number of texts, as more words then seem telling by chance.
        toxic_share = size[1]["texts"] / (size[0]["texts"] + size[1]["texts"])
        both = F.col("toxic_texts") + F.col("clean_texts")
        surprise = 2 * (F.col("toxic_texts") * F.log(F.col("toxic_texts") / (both * toxic_share))
                        + F.when(F.col("clean_texts") > 0, F.col("clean_texts") * F.log(F.col("clean_texts") / (both * (1 - toxic_share)))).otherwise(0.0))
        telling = (F.col("toxic_texts") > both * toxic_share) & (surprise >= 1.3 * math.log(size[1]["texts"]))
        rows = _sums(sample, _entries_of).where(F.col("toxic_texts") >= least_texts).withColumn("weight", log_ratio) \
            .where((F.col("weight") >= math.log(least_ratio)) & telling) \
            .orderBy(F.desc("toxic_texts"), "entry").limit(most_entries).select("entry", "weight").collect()
        entries = {r["entry"]: r["weight"] for r in rows}

        plain = ToxicityModel(entries, 0.0, 1.0, 0.0)

        def around_hits(words: list[str]) -> Counter:
            """Whole words that hold a hit, and the pairs they form with their neighbours."""
            starts, at = {}, 0
            for k, word in enumerate(words):
                starts[at] = k
                at += len(word) + 1
            found: Counter = Counter()
            for start in hits(machine(), words):
                k = starts[start]
                found[f" {words[k]} "] += 1
                if k:
                    found[f" {words[k - 1]} {words[k]} "] += 1
                if k + 1 < len(words):
                    found[f" {words[k]} {words[k + 1]} "] += 1
            return found

        cache = []

        def machine():
            if not cache:
                cache.append(plain.automaton())
            return cache[0]

        if entries:
            fine = _sums(sample, around_hits).where((F.col("clean_texts") >= 2) & (log_ratio < math.log(least_ratio) / 2)) \
                .orderBy(F.desc("clean_texts"), "entry").limit(most_entries).select("entry").collect()
            entries |= {r["entry"]: 0.0 for r in fine}

        final = ToxicityModel(entries, 0.0, 1.0, 0.0)

        def measured(frames):
            automaton = final.automaton()
            for frame in frames:
                x = _features(automaton, frame["text"])
                yield pd.DataFrame({"weight": x[:, 0], "words": x[:, 1], "toxic": frame["toxic"], "share": frame["share"]})

        # Four numbers for each of the sampled texts.
        seen = sample.mapInPandas(measured, "weight double, words double, toxic int, share double").toPandas()
    finally:
        sample.unpersist()
    x = seen[["weight", "words"]].to_numpy() / [10.0, 100.0]
    bias, per_weight, per_word = _logistic(x, seen["toxic"].to_numpy(float), 1 / seen["share"].to_numpy())
    return ToxicityModel(entries, float(bias), float(per_weight) / 10, float(per_word) / 100)


def score_column(model: ToxicityModel):
    """A column function from text to its score between 0 and 1."""
    cache = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not cache:
            cache.append(model.automaton())
        x = _features(cache[0], texts.fillna(""))
        z = model.bias + model.per_weight * x[:, 0] + model.per_word * x[:, 1]
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of `docs`; null texts count as empty, and empty texts get a score too."""
    return docs.select("doc_id", score_column(model)(text_of()).alias("score"))
