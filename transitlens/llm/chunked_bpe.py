"""Byte-pair encoding of a corpus in which text that documents share is encoded once, and decoding.

A rolling hash cuts texts where their own content says so, which makes equal passages fall into equal chunks
wherever they stand. The work has three steps:

1. Chunks that occur more than once are found by counting their hashes. A bit set of fixed size tells every task
   about them. Should it ever fill up, text that isn't shared takes the longer way of step 2 as well; results stay
   the same.
2. Shared chunks are dealt out by content. Each task sends a chunk's text once, so a partition that grows too large
   can be split between the tasks it came from. All other text is encoded where it lies.
3. A document's parts come together. White space separates words, and a chunk is encoded from its first to its last
   white space. What lies around a cut is joined and encoded again, together with further chunks until white space
   ends it on both sides, so that the ids agree exactly with those of the uncut text.

The tokenizer must drop white space and mark the ends of words, so that words don't affect each other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b, shake_128
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlens.llm.documents import text_of

#: A random number for each byte.
GEAR = np.frombuffer(shake_128(b"gear").digest(1024), "<u4")
#: Bytes that a rolling hash covers, and the least length of a chunk.
WINDOW, LEAST = 32, 256
#: Rows handled at once inside a task, and words that a task remembers.
ROWS, WORDS = 500, 1_000_000

#: Text whose case, composition and word classes are the same in every library, without U+0000.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
#: How the vocabulary splits such text in lower case.
PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")

PART = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("part", pa.int32()),
                  ("head", pa.binary()), ("ids", pa.binary()), ("tail", pa.binary())])
PART_TYPES = "doc_id long, copy long, part int, head binary, ids binary, tail binary"
TEXT = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
USE = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("part", pa.int32()), ("chunk", pa.binary()), ("text", pa.binary())])


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, (bytes, str, np.ndarray)))
        if len(held) >= 10_000 or size > 8_000_000:
            yield batch_of(held, schema)
            held, size = [], 0
    yield batch_of(held, schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def byte_ranks(vocabulary: dict[str, int], suffix: str) -> dict[bytes, int]:
    """The vocabulary by bytes, with the end of a word as a zero byte.

    In the file a printable Latin-1 character stands for its own byte, and the characters from U+0100 on for the
    other bytes in turn.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(sorted({*range(256)} - {*printable}))}
    ranks = {}
    for token, number in vocabulary.items():
        if all(c in byte for c in token) and not token.startswith("<|"):
            word = token.removesuffix(suffix)
            ranks[bytes(byte[c] for c in word or token) + b"\0" * (0 < len(word) < len(token))] = number
    return ranks


class WordIds(dict):
    """The ids of words between white space, as packed numbers; encoded on first sight, then remembered."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if not model.get("end_of_word_suffix"):
            raise ValueError(f"{tokenizer_file} doesn't mark the ends of words")
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(size)]
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                        mergeable_ranks=byte_ranks(model["vocab"], model["end_of_word_suffix"]))

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and "<|" not in word:
            ids = self.merges.encode_ordinary("\0".join([*PIECE.findall(word.lower()), ""]))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= WORDS:
            self.clear()
        self[word] = packed = np.array(ids, self.kind).tobytes()
        return packed

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.decode().replace("\n", " ").split(" ")))

    def part(self, text: bytes) -> tuple[bytes, bytes | None, bytes | None]:
        """(text before the first white space, ids up to the last, text after it); all is head if there is none."""
        spaced = text.replace(b"\n", b" ")
        first, last = spaced.find(b" "), spaced.rfind(b" ")
        return (text, None, None) if first < 0 else (text[:first], self.encode(text[first:last]), text[last + 1:])

    def decode(self, ids: list[int]) -> str:
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def chunk_ends(texts: list[bytes], average: int) -> list[list[int]]:
    """Where each text's chunks end. Cuts depend on the `WINDOW` bytes before them alone and never part a character."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    rolling = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    cuts = np.flatnonzero(rolling[:-1] < (1 << 32) // average) + 1
    cuts = cuts[data[cuts] & 0xC0 != 0x80]
    found, start = [], 0
    for text in texts:
        end, last, ends = start + len(text), start, []
        for cut in cuts[np.searchsorted(cuts, start + LEAST):np.searchsorted(cuts, end)].tolist():
            if cut - last >= LEAST:
                ends.append(cut - start)
                last = cut
        found.append([*ends, len(text)])
        start = end
    return found


def chunks(batch: pa.RecordBatch, average: int) -> Iterator[tuple[int | None, bytes, list[tuple[int, int, bytes]]]]:
    """(doc_id, text, [(start, end, hash)]) of each row; an empty text is one empty chunk."""
    texts = batch.column(1).to_pylist()
    for doc_id, text, ends in zip(batch.column(0).to_pylist(), texts, chunk_ends(texts, average), strict=True):
        yield doc_id, text, [(a, b, blake2b(text[a:b], digest_size=16).digest()) for a, b in zip([0, *ends], ends)]


def number(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def shared_bits(texts: DataFrame, average: int, bits: int) -> np.ndarray:
    """A set of `bits` bits, in words of 64, with one set for the hash of each chunk that occurs more than once."""
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"hash": [number(h) for _, _, found in chunks(batch, average) for _, _, h in found]},
                                             pa.schema([("hash", pa.int64())]))

    several = texts.mapInArrow(hashes, "hash long").groupBy("hash").count().where("count > 1")
    words = several.select(F.pmod("hash", F.lit(bits)).alias("bit")).groupBy(F.shiftright("bit", 6).cast("int").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS int))")).alias("bits"))
    found = np.zeros(bits // 64, np.int64)
    for row in words.toPandas().itertuples():  # at most bits / 64 rows, whatever the corpus
        found[row.word] = row.bits
    return found


def encode(docs: DataFrame, tokenizer_file: str, average: int = 1024, bits: int = 1 << 26) -> DataFrame:
    """(doc_id, ids, decoded): each document's token ids, without special tokens added, and the text they stand for.

    The ids are those that the `tokenizers` library gives for the whole text, of any length. A null text counts as
    empty and has no ids. Repeated rows come back as often as they appear; an empty table gives no rows.
    `tokenizer_file` must exist on every executor. Chunks are about `average` bytes longer than 256.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().cast("binary").alias("text"))
    known = spark.sparkContext.broadcast(shared_bits(texts, average, bits))

    def is_shared(digest: bytes) -> bool:
        word, bit = divmod(number(digest) % bits, 64)
        return bool(int(known.value[word]) >> bit & 1)

    def located(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, int, bytes, list[tuple[int, int, bytes, bool]]]]:
        for doc_id, text, found in (row for batch in slices(batches) for row in chunks(batch, average)):
            copy = number(blake2b(b"".join(h for _, _, h in found)).digest())
            yield doc_id, copy, text, [(a, b, h, is_shared(h)) for a, b, h in found]

    def uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every use of a shared chunk; the first in a task brings the text."""
        def rows() -> Iterator[tuple]:
            sent = set()
            for doc_id, copy, text, found in located(batches):
                for part, (a, b, digest, shared) in enumerate(found):
                    if shared:
                        yield doc_id, copy, part, digest, None if digest in sent else text[a:b]
                        sent.add(digest)
        return in_batches(rows(), USE)

    def once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encodes the chunks of sorted uses, whose text comes first, once each."""
        def rows() -> Iterator[tuple]:
            words, last, encoded = WordIds(tokenizer_file), None, ()
            for doc_id, copy, part, digest, text in rows_of(batches):
                if digest != last:
                    last, encoded = digest, words.part(text)
                yield doc_id, copy, part, *encoded
        return in_batches(rows(), PART)

    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encodes what lies between shared chunks in place, chunks that follow each other as one."""
        def rows() -> Iterator[tuple]:
            words = WordIds(tokenizer_file)
            for doc_id, copy, text, found in located(batches):
                start = None
                for part, (a, b, _, shared) in enumerate([*found, (len(text), len(text), b"", True)]):
                    if start is None and not shared:
                        start = part, a
                    elif start is not None and shared:
                        yield doc_id, copy, start[0], *words.part(text[start[1]:a])
                        start = None
        return in_batches(rows(), PART)

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Puts the sorted parts of each document together and encodes the text around cuts."""
        def rows() -> Iterator[tuple]:
            words = WordIds(tokenizer_file)
            for (doc_id, _), parts in groupby(rows_of(batches), key=lambda row: row[:2]):
                done, around, first, last, copies = [], b"", None, None, 0
                for _, _, part, head, ids, tail in parts:
                    first = part if first is None else first
                    copies += part == first
                    if part != last:  # else it belongs to a repeated row
                        around += head
                        if ids is not None:
                            done += [words.encode(around), ids]
                            around = tail
                    last = part
                ids = np.frombuffer(b"".join([*done, words.encode(around)]), words.kind).astype(np.int32)
                yield from [(doc_id, ids, words.decode(ids.tolist()))] * copies

        return in_batches(rows(), TEXT)

    dealt = spark.sql("SELECT /*+ REBALANCE(chunk) */ * FROM {uses}",
                      uses=texts.mapInArrow(uses, "doc_id long, copy long, part int, chunk binary, text binary"))
    shared = dealt.sortWithinPartitions("chunk", F.col("text").isNull()).mapInArrow(once, PART_TYPES)
    return texts.mapInArrow(own, PART_TYPES).unionByName(shared).repartition("doc_id", "copy") \
        .sortWithinPartitions("doc_id", "copy", "part").mapInArrow(joined, "doc_id long, ids array<int>, decoded string")
