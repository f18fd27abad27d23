"""SimHash near-duplicates: fingerprints within a few bits of each other, linked into groups.

A fingerprint has one bit for each bit of a 64-bit hash, set if most of the text's word shingles set it. To
find pairs that differ in at most d bits, fingerprints are cut into b blocks: at least b - d blocks of such a
pair agree, so the pair meets under one of the choices of b - d blocks. Members of a meeting place are compared
by their Hamming distance, and only the links that tie the place's groups together are kept, never all pairs.
Places with many members are cut into pairs of chunks, each compared on its own. Equal fingerprints are merged
before all this, so a group of copies counts once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.documents import text_of
from transitlens.operators.components import component_roots
from transitlens.session import materialize

BITS = 64


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number; 0 for a text without words.

    A-Z are lower-cased and words split at ASCII white space. A text with fewer words than a shingle is one
    shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends, strict=True)], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42, with_hash: bool = False) -> DataFrame:
    """(doc_id, simhash) for every row; simhash is the fingerprint's 64 bits as a signed long.

    `with_hash` adds text_hash, a plain hash of the text.
    """
    more = ["text_hash"] if with_hash else []

    def batches(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            prints = np.array([fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints), *batch.columns[2:]], ["doc_id", "simhash", *more])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().cast("binary").alias("text"),
                       *[F.xxhash64(text_of()).alias(c) for c in more]) \
        .mapInArrow(batches, ", ".join(f"{c} long" for c in ("doc_id", "simhash", *more)))


def _masks(blocks: int, agreeing: int) -> list[int]:
    """A signed mask for each choice of `agreeing` out of `blocks` blocks."""
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(choice) for choice in combinations(parts, agreeing)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def linking_pairs(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Pairs within `distance` bits that join `members` (distinct, unsigned) into the groups all such pairs form."""
    pairs, rest = [], members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                found = rest[near]
                pairs.extend((one, other) for other in found)
                reached.extend(found)
                rest = rest[~near]
    return pairs


def links(prints: DataFrame, distance: int = 4, blocks: int = 7, chunk: int = 4_096) -> DataFrame:
    """(a, b): pairs of distinct values of `prints.simhash` whose links give the groups within `distance` bits.

    No pair is lost for the groups: each pair within the distance is compared in some place, and each place
    keeps links enough to join what it compares. A place with over `chunk` members is cut into chunks, and
    every two of its chunks are compared together.
    """
    if blocks <= distance:
        raise ValueError("blocks must exceed the distance, else close pairs need not share a block")
    places = prints.select("simhash", F.explode(F.array(*[
        F.struct(F.lit(k).alias("choice"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("shared"))
        for k, mask in enumerate(_masks(blocks, blocks - distance))])).alias("place")).select("simhash", "place.*")
    shared, _ = materialize(
        places.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1), "simhash-places")
    chunks = F.ceil(F.col("members") / chunk).cast("int")
    own = F.pmod(F.xxhash64("simhash"), F.col("chunks")).cast("int")
    rows = places.join(shared, ["choice", "shared"]).withColumn("chunks", chunks).withColumn("own", own) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")) \
        .where((F.col("chunks") == 1) | (F.col("own") != F.col("other")))
    compared = rows.groupBy("choice", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")) \
        .agg(F.collect_list("simhash").alias("members")).select("members")

    def joined(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = [p for m in frame["members"] for p in linking_pairs(np.asarray(m, np.int64).view(np.uint64), distance)]
            both = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": both.min(axis=1), "b": both.max(axis=1)}).drop_duplicates()

    return compared.mapInPandas(joined, "a long, b long").distinct()


def _rooted(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """(simhash, first_id, root): the smallest doc_id of each fingerprint, and one fingerprint that names its group."""
    groups, _ = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-groups")
    roots = component_roots(links(groups.select("simhash"), distance, blocks), "a", "b")
    return groups.join(roots, groups.simhash == roots.node, "left") \
        .select("simhash", "first_id", F.coalesce("root", "simhash").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 7) -> DataFrame:
    """One row per document: (doc_id, simhash, component_id).

    Documents whose fingerprints differ in at most `distance` bits are linked, and component_id is the smallest
    doc_id that links lead to. Null texts count as empty; texts without words have fingerprint 0, which links
    like any other. Rows with a null doc_id belong to groups but never name one, unless the whole group has
    none: its component_id is null. An empty table gives no rows.
    """
    prints, _ = materialize(fingerprints(docs, shingle), "simhashes")
    rooted = _rooted(prints, distance, blocks)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components, _ = materialize(rooted.join(named, "root").select("simhash", "component_id"), "simhash-components")
    return prints.join(components, "simhash").select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 7) -> DataFrame:
    """One row of `docs`, with all its columns, for each group of `near_duplicates`: one with the group's smallest doc_id.

    Rows are told apart by id and text, so different texts stay even if they have no id or share one.
    """
    prints, _ = materialize(fingerprints(docs, shingle, with_hash=True), "simhashes")
    kept = prints.join(_rooted(prints, distance, blocks).select("simhash", "root"), "simhash").groupBy("root") \
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("kept")).select("kept.*")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64(text_of()).alias("hash"))
    staying = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_semi")
    return staying.dropDuplicates(["id", "hash"]).select("row.*")
