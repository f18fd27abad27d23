"""Masked pseudo-likelihood of documents under a small bidirectional network trained on the corpus itself.

The network sees two words on each side of a position and predicts the word there in three steps: the first digit
of its class from the window, the second from the window and the first, and the word itself from its share of all
words of the class in the corpus. Every word of the corpus so has a probability of its own, and the number of
vectors that the window is made of grows with the number of distinct words. In each round every task trains a copy
of the network on the positions of all its documents, and Spark averages the copies, weighted by what they saw.
Summed conditional log-probabilities over all positions score a document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.documents import text_of
from transitlens.session import materialize, remove_materialized

DIGIT = 64
CLASSES = DIGIT * DIGIT
#: The code of places outside the document.
OUTSIDE = -1
REACH = 2
#: Distinct words for each vector of the window; all tasks hold all vectors in memory.
WORDS_A_VECTOR = 64
#: The upper bits of a code, which are mixed best, choose its vector and class.
SHIFT = 39


_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
_LETTERS = np.random.default_rng(1).integers(1, 2 ** 63, 256, np.uint64)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_PLACES = np.random.default_rng(2).integers(0, 2 ** 62, 256, np.uint64) * 2 + 1


def _encode(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in one array, each text followed by places outside, and the number of words of each.

    A word's code is a 63-bit hash of its bytes and their places in it, A-Z folded, for all words at once.
    """
    texts = list(texts)
    letters = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[letters]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    sizes = np.diff(np.searchsorted(starts, text_ends, side="right"), prepend=0)
    codes = np.full(len(starts) + REACH * (len(texts) + 1), OUTSIDE)
    if len(starts):
        lengths = ends - starts
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        mixed = _LETTERS[letters[~_SPACE[letters]]] * _PLACES[place % 256]
        hashed = np.add.reduceat(mixed, np.cumsum(lengths) - lengths)
        codes[np.arange(len(starts)) + REACH * (1 + np.repeat(np.arange(len(texts)), sizes))] = hashed >> np.uint64(1)
    return codes, sizes


@dataclass
class WindowNetwork:
    """Rows of 32-bit weights. `left` and `right` hold the window's vectors, the last for places outside.

    Their number without the last is a multiple of CLASSES, so that words which share a vector share a class.
    """

    left: np.ndarray
    right: np.ndarray
    first: np.ndarray
    second: np.ndarray
    digit: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, words: int = 0, width: int = 32, seed: int = 7) -> WindowNetwork:
        """A network for a corpus with `words` distinct words."""
        vectors = CLASSES * max(1, -(-words // (WORDS_A_VECTOR * CLASSES)))
        draw = np.random.default_rng(seed).standard_normal
        sizes = {"left": vectors + 1, "right": vectors + 1, "first": DIGIT, "second": DIGIT, "digit": DIGIT}
        rows = {name: (0.1 * draw((n, width))).astype(np.float32) for name, n in sizes.items()}
        return cls(**rows, bias=np.zeros((2 * DIGIT // width, width), np.float32))

    def rows(self) -> np.ndarray:
        return np.concatenate([getattr(self, f.name) for f in fields(self)])

    def replaced(self, rows: np.ndarray) -> WindowNetwork:
        ends = np.cumsum([len(getattr(self, f.name)) for f in fields(self)])
        return WindowNetwork(*np.split(rows.astype(np.float32), ends[:-1]))

    def places(self, codes: np.ndarray) -> np.ndarray:
        """The row in `left` and `right` of each code."""
        vectors = len(self.left) - 1
        return np.where(codes == OUTSIDE, vectors, (codes >> SHIFT) % vectors)

    def _look(self, codes: np.ndarray, at: np.ndarray):
        """The window's vector at the places `at`, and a column of scores for each place and digit.

        Here and below, `codes` are rows as `places` gives them.
        """
        window = np.tanh(self.left[codes[at - 1]] + self.left[codes[at - 2]] + self.right[codes[at + 1]] + self.right[codes[at + 2]])
        bias = self.bias.reshape(2, DIGIT, 1)
        informed = window + self.digit[codes[at] % CLASSES // DIGIT]
        return window, informed, self.first @ window.T + bias[0], self.second @ informed.T + bias[1]

    def log_probabilities(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        out, n = np.zeros(len(at), np.float32), 1 << 11
        for k in range(0, len(at), n):
            here = at[k:k + n]
            _, _, one, two = self._look(codes, here)
            for scores_of, digit in ((one, codes[here] % CLASSES // DIGIT), (two, codes[here] % DIGIT)):
                scores_of -= scores_of.max(axis=0)
                out[k:k + n] += scores_of[digit, np.arange(len(here))] - np.log(np.exp(scores_of).sum(axis=0))
        return out

    def learn(self, codes: np.ndarray, at: np.ndarray, seen: dict[str, np.ndarray], rate: float) -> None:
        """One step on the places `at`, scaled by each row's gradients so far (`seen`)."""
        window, informed, one, two = self._look(codes, at)
        place, high, low = np.arange(len(at)), codes[at] % CLASSES // DIGIT, codes[at] % DIGIT
        one, two = _softmax(one), _softmax(two)
        one[high, place] -= 1
        two[low, place] -= 1
        back_two = two.T @ self.second
        back = (one.T @ self.first + back_two) * (1 - window ** 2)
        marks = np.zeros((DIGIT, len(at)), np.float32)
        marks[high, place] = 1
        dense = {"first": one @ window, "second": two @ informed, "digit": marks @ back_two,
                 "bias": np.concatenate([one.sum(axis=1), two.sum(axis=1)]).reshape(self.bias.shape)}
        for name, slope in dense.items():
            seen[name] += (slope ** 2).mean(axis=1)
            getattr(self, name)[:] -= rate * slope / np.sqrt(seen[name] + 1e-6)[:, None]
        for name, places in (("left", (at - 1, at - 2)), ("right", (at + 1, at + 2))):
            used = np.concatenate([codes[p] for p in places]).astype(np.int32)
            order = np.argsort(used)
            used = used[order]
            starts = np.flatnonzero(np.diff(used, prepend=-1))
            rows = used[starts]
            slope = np.add.reduceat(back[order % len(at)], starts, axis=0)
            total = seen[name][rows] + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
            seen[name][rows] = total
            slope *= (rate / np.sqrt(total + 1e-6))[:, None]
            getattr(self, name)[rows] -= slope


def _softmax(x: np.ndarray) -> np.ndarray:
    """Each column's softmax, in place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


def _bytes_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_of().cast("binary").alias("text"))


@dataclass
class WordShares:
    """How often each word stands in the corpus. Words that stand there once need no entry."""

    codes: np.ndarray
    log_counts: np.ndarray
    log_totals: np.ndarray

    def log_shares(self, codes: np.ndarray) -> np.ndarray:
        """The logarithm of each word's share of its class; a new word counts like one that stands there once."""
        logs = np.zeros(len(codes), np.float32)
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            logs = np.where(self.codes[at] == codes, self.log_counts[at], logs)
        return logs - self.log_totals[(codes >> SHIFT) % CLASSES]


@dataclass
class LanguageModel:
    """A trained network, the shares of words, and the number of positions that the network learnt from."""

    network: WindowNetwork
    shares: WordShares
    learnt: int


def count_words(docs: DataFrame) -> tuple[WordShares, int]:
    """The shares of all words of `docs`, and the number of distinct ones."""
    def counted(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [_encode(frame["text"].iloc[k:k + 256])[0] for k in range(0, len(frame), 256)]
            found, n = np.unique(np.concatenate([np.zeros(0, np.int64), *[p[p != OUTSIDE] for p in parts]]), return_counts=True)
            yield pd.DataFrame({"code": found, "n": n})

    words, path = materialize(_bytes_of(docs).select("text").mapInPandas(counted, "code long, n long")
                           .groupBy("code").agg(F.sum("n").alias("n")), "word-counts")
    classes = words.groupBy((F.shiftright("code", SHIFT) % CLASSES).alias("class")) \
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    totals = np.ones(CLASSES)
    totals[classes["class"].to_numpy(int)] = classes["n"]
    # Arrow keeps millions of words as plain arrays on the driver.
    repeated = words.where("n > 1").select("code", F.log("n").cast("float").alias("n")).toArrow()
    codes = repeated["code"].to_numpy()
    order = np.argsort(codes)
    remove_materialized(docs.sparkSession, path)
    return WordShares(codes[order], repeated["n"].to_numpy()[order], np.log(totals).astype(np.float32)), int(classes["words"].sum())


def _mean_rows(parts: pd.DataFrame) -> pd.DataFrame:
    """One block of rows, averaged over the copies of the network."""
    total = sum(seen * np.frombuffer(rows, np.float32).astype(np.float64) for seen, rows in zip(parts["seen"], parts["rows"], strict=True))
    return pd.DataFrame({"block": parts["block"].iloc[:1], "seen": [parts["seen"].sum()], "rows": [(total / parts["seen"].sum()).astype(np.float32).tobytes()]})


def train(docs: DataFrame, rounds: int = 1, masked: float = 1.0, rate: float = 0.1, batch: int = 2_048) -> LanguageModel:
    """A model trained on all of `docs`: in each round a share `masked` of the positions of every document.

    The window never holds the word that it predicts, so all positions can be learnt from at once.
    Averaged weights and the counts of repeated words reach the driver. Documents without words teach nothing; if
    none has words the network stays as it was drawn.
    """
    shares, words = count_words(docs)
    network = WindowNetwork.fresh(words)
    block, learnt = 1_024, 0
    for turn in range(rounds):
        start = network

        def trained(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, total = start.replaced(start.rows()), 0
            seen = {f.name: np.zeros(len(getattr(own, f.name)), np.float32) for f in fields(own)}
            draw = np.random.default_rng(turn)
            for frame in frames:
                for k in range(0, len(frame), 256):
                    codes, _ = _encode(frame["text"].iloc[k:k + 256])
                    at = np.flatnonzero(codes != OUTSIDE)
                    at = draw.permutation(at[draw.random(len(at)) < masked])
                    codes = own.places(codes)
                    for b in range(0, len(at), batch):
                        own.learn(codes, at[b:b + batch], seen, rate)
                    total += len(at)
            if total:
                rows = own.rows()
                for k in range(0, len(rows), block):
                    yield pd.DataFrame({"block": [k // block], "seen": [float(total)], "rows": [rows[k:k + block].tobytes()]})

        means = _bytes_of(docs).select("text").mapInPandas(trained, "block int, seen double, rows binary") \
            .groupBy("block").applyInPandas(_mean_rows, "block int, seen double, rows binary").toArrow().to_pandas().sort_values("block")
        if len(means):
            learnt += int(means["seen"].iloc[0])
            network = network.replaced(np.frombuffer(b"".join(means["rows"]), np.float32).reshape(-1, start.left.shape[1]))
    return LanguageModel(network, shares, learnt)


def scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) for every row, over all words of its text.

    A text without words, or a null one, has likelihood 0 and no mean.
    """
    def scored(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), 256):
                part = frame.iloc[k:k + 256]
                codes, sizes = _encode(part["text"])
                at = np.flatnonzero(codes != OUTSIDE)
                logs = model.network.log_probabilities(model.network.places(codes), at) + model.shares.log_shares(codes[at])
                sums = np.diff(np.concatenate([[0.0], np.cumsum(logs, dtype=np.float64)])[np.concatenate([[0], np.cumsum(sizes)])])
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_words": sizes, "log_likelihood": sums})

    return _bytes_of(docs).mapInPandas(scored, "doc_id string, n_words long, log_likelihood double").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words", "log_likelihood",
        F.try_divide("log_likelihood", "n_words").alias("mean_log_likelihood"))
