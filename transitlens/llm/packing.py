"""Packing tokenised documents into sequences of a fixed length by minimum bin slack.

Texts become token ids inside tasks; only what places a piece travels on: document, place, length, checksum and,
if asked for, the ids. Pieces are dealt into lots of bounded size, and within a lot one sequence after another
is filled with the fullest combination of the lengths that are left, found by subset sums on a bit set.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlens.llm.documents import text_of
from transitlens.session import materialize

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def byte_bpe(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a file of token ranks, with the end-of-text string as the id after the last rank."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


class Encoder:
    """Token ids of texts by the fast library, and by the thorough one where the fast one gives up.

    The fast one fails on extremely long runs of white space. The thorough one reads the same vocabulary from the
    `.json` file beside the file of ranks.
    """

    def __init__(self, ranks_file: str):
        self.fast, self.file, self.thorough = byte_bpe(ranks_file), os.path.splitext(ranks_file)[0] + ".json", None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.thorough = self.thorough or Tokenizer.from_file(self.file)
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: all of `capacity` but the first, which has the rest."""
    first = length % capacity or min(length, capacity)
    yield 0, first
    for start in range(first, length, capacity):
        yield start, capacity


def pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each document's ids and `end_id`, cut to `capacity`.

    `ranks_file` must exist on every executor. The checksum is CRC-32 over the ids as unsigned little-endian
    32-bit numbers. A null or empty text is the one id `end_id`.
    """
    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(kinds + [("ids", pa.list_(pa.int32()))] * with_ids)

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(encode(text), np.uint32(end_id)).astype("<u4", copy=False)
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        own = ids[start:start + length]
                        rows.append((doc_id, piece, start, length, zlib.crc32(own.tobytes()), own.view("<i4"))[:len(schema)])
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths, each used at most as often as `counts` says, whose sum is the largest up to `capacity`.

    The longest length left is always used: some sequence must take it. Bit s of a set says that the sum s is
    within reach; the search ends at the first set that reaches `capacity`.
    """
    lengths = sorted((n for n, left in counts.items() if left), reverse=True)
    whole = (1 << capacity + 1) - 1
    sets, steps = [1 << lengths[0]], []
    for k, length in enumerate(lengths):
        for _ in range(min(counts[length] - (k == 0), capacity // length)):
            reached = sets[-1] | sets[-1] << length & whole
            if reached == sets[-1]:
                break
            sets.append(reached)
            steps.append(length)
            if reached >> capacity:
                break
        if sets[-1] >> capacity:
            break
    total, used = sets[-1].bit_length() - 1, [lengths[0]]
    for before, length in zip(sets[-2::-1], steps[::-1], strict=True):
        if not before >> total & 1:
            used.append(length)
            total -= length
    return used


def minimum_bin_slack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(bin, offset) of each length and the number of bins. Lengths lie between 1 and `capacity`."""
    order = np.argsort(lengths, kind="stable")
    values, firsts = np.unique(lengths[order], return_index=True)
    ends = np.append(firsts[1:], len(lengths))
    free = {int(v): [int(a), int(b)] for v, a, b in zip(values, firsts, ends, strict=True)}
    counts = {v: b - a for v, (a, b) in free.items()}
    bins, offsets, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while counts:
        used = fullest(counts, capacity)
        needs = {v: used.count(v) for v in used}
        # The same combination again while the lengths last: it stays the fullest one for its longest length.
        for _ in range(min(counts[v] // need for v, need in needs.items())):
            at = 0
            for v in used:
                row = order[free[v][0]]
                free[v][0] += 1
                bins[row], offsets[row] = n, at
                at += v
            n += 1
        for v in needs:
            counts[v] = free[v][1] - free[v][0]
            if not counts[v]:
                del counts[v]
    return bins, offsets, n


def pack(parts: DataFrame, capacity: int = 1024, lot: int = 5_000) -> DataFrame:
    """`parts` (doc_id, piece, length, ...) with `sequence_id` and `offset`, gapless from 0 in each sequence.

    Pieces of full length are sequences of their own. The others are dealt by hash into lots of about `lot`
    pieces, each packed by one task; more lots than one cost about one part-filled sequence each. Lengths must
    lie between 1 and `capacity`. Repeated rows are packed as often as they appear. No rows give no sequences.
    """
    whole = F.col("length") == capacity
    short = parts.where(~whole)
    lots = max(1, round(short.count() / lot))
    columns = parts.columns
    # A piece's own hash names its sequence; low bits are left to the packed sequences below.
    alone = parts.where(whole).withColumn("lot", F.lit(-1).cast("long"))
    dealt = short.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(lots)))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        bins, offsets, _ = minimum_bin_slack(frame["length"].to_numpy(), capacity)
        frame["sequence_id"], frame["offset"] = (frame["lot"] + 1) * (1 << 32) + bins, offsets
        return frame[[*columns, "sequence_id", "offset"]]

    schema = parts.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    filled = dealt.groupBy("lot").applyInPandas(packed, schema)
    numbered = alone.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return filled.unionByName(numbered.select(*columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False,
                   lot: int = 5_000) -> DataFrame:
    """Tokenises and packs whole documents: one row per piece with its place in its sequence.

    (doc_id, piece, start, length, ids_crc32[, ids], sequence_id, offset). With `with_ids` the rows of a
    sequence, by offset, hold its training tokens.
    """
    parts, _ = materialize(pieces(docs, ranks_file, capacity, end_id, with_ids), "token-pieces")
    return pack(parts, capacity, lot)
