"""Exact duplicates: owners of equal texts, found in compressed radix (Patricia) tries.

Texts are dealt out by length and content hash, so equal texts meet in one partition. There every text is
inserted byte by byte into a trie whose terminal nodes hold the identifier that owns the text and how many
rows carry it. Two texts share a terminal only if all their bytes agree; the hash decides the partition, never
equality. Before the shuffle each task already merges the repeats among its own rows in a trie, so a text that
a third of all rows share reaches its partition once per task instead of once per row.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.documents import partitions, text_of

#: Bytes of text that one trie holds before it spills or is passed on.
TRIE_BYTES = 128 << 20


class _Node:
    __slots__ = ("edge", "children", "value")

    def __init__(self, edge: bytes, children: dict, value: list | None):
        self.edge, self.children, self.value = edge, children, value


class _Spilled:
    """Stands in the trie for a subtree whose keys lie in a temporary file of this task."""

    def __init__(self):
        self.file = tempfile.TemporaryFile()

    def add(self, key: bytes, value: list) -> None:
        pickle.dump((key, value), self.file, protocol=pickle.HIGHEST_PROTOCOL)

    def entries(self) -> Iterator[tuple[bytes, list]]:
        self.file.seek(0)
        while True:
            try:
                yield pickle.load(self.file)
            except EOFError:
                self.file.close()
                return


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Maps byte strings to [owner, count, tag]; the owner is the largest or smallest identifier inserted.

    Beyond `limit` stored bytes the heaviest subtree below the first branching moves to a temporary file.
    Later keys that lead there are appended to the file, and `items` builds a trie of its own for it.
    """

    def __init__(self, keep: str = "max", limit: int | None = TRIE_BYTES):
        self.keep, self.limit = keep, limit
        self.root, self.bytes = _Node(b"", {}, None), 0

    def _merge(self, into: list, value: list) -> None:
        owner, other = into[0], value[0]
        if owner is None or other is not None and (other > owner if self.keep == "max" else other < owner):
            into[0] = other
        into[1] += value[1]

    def insert(self, key: bytes, value: list) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], {}, value)
                self.bytes += len(key) - at + 200
                if self.limit and self.bytes > self.limit:
                    self._spill()
                return
            if isinstance(child, _Spilled):
                child.add(key, value)
                return
            edge = child.edge
            if not key.startswith(edge, at):
                same = _shared(edge, key[at:at + len(edge)])
                node.children[key[at]] = _Node(edge[:same], {edge[same]: child}, None)
                child.edge = edge[same:]
                child = node.children[key[at]]
                edge = child.edge
            node, at = child, at + len(edge)
        if node.value is None:
            node.value = value
        else:
            self._merge(node.value, value)

    def _walk(self, node: _Node, prefix: bytes) -> Iterator[tuple[bytes, list | _Spilled]]:
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            if isinstance(node, _Spilled):
                yield prefix, node
                continue
            prefix += node.edge
            if node.value is not None:
                yield prefix, node.value
            stack.extend((child, prefix) for child in node.children.values())

    def _spill(self) -> None:
        node, prefix = self.root, b""
        while len(node.children) == 1 and isinstance(only := next(iter(node.children.values())), _Node) and only.children:
            node, prefix = only, prefix + only.edge
        weights = {first: sum(len(key) - len(prefix) for key, value in self._walk(child, prefix))
                   for first, child in node.children.items() if isinstance(child, _Node)}
        if len(node.children) < 2 or not weights:
            return
        first = max(weights, key=weights.get)
        spilled = _Spilled()
        for key, value in self._walk(node.children[first], prefix):
            for entry in value.entries() if isinstance(value, _Spilled) else [(key, value)]:
                spilled.add(*entry)
        node.children[first] = spilled
        self.bytes = sum(len(n.edge) + 200 for n in self._nodes())

    def _nodes(self) -> Iterator[_Node]:
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                yield node
                stack.extend(node.children.values())

    def items(self) -> Iterator[tuple[bytes, list]]:
        for key, value in self._walk(self.root, b""):
            if isinstance(value, _Spilled):
                below = PatriciaTrie(self.keep, self.limit)
                for entry in value.entries():
                    below.insert(*entry)
                yield from below.items()
            else:
                yield key, value


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True)


_PARTIAL = pa.schema([("bytes", pa.binary()), ("digest", pa.string()), ("owner", pa.int64()), ("copies", pa.int64())])


def _merge_own_rows(keep: str, limit: int):
    def merged(batches):
        def flush(trie):
            rows, size = [], 0
            for key, (owner, copies, digest) in trie.items():
                rows.append((key, digest, owner, copies))
                size += len(key)
                if size > 8 << 20:
                    yield _batch(rows, _PARTIAL)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, _PARTIAL)

        trie = PatriciaTrie(keep, None)
        for key, digest, owner in _rows(batches):
            trie.insert(key, [owner, 1, digest])
            if trie.bytes > limit:
                yield from flush(trie)
                trie = PatriciaTrie(keep, None)
        yield from flush(trie)

    return merged


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


_OWNERS = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _repeated(keep: str, limit: int):
    def owners(batches):
        trie, rows = PatriciaTrie(keep, limit), []
        for key, digest, owner, copies in _rows(batches):
            trie.insert(key, [owner, copies, digest])
        for _, (owner, copies, digest) in trie.items():
            if copies > 1:
                rows.append((digest, owner, copies))
                if len(rows) == 10_000:
                    yield _batch(rows, _OWNERS)
                    rows = []
        if rows:
            yield _batch(rows, _OWNERS)

    return owners


def exact_duplicates(docs: DataFrame, keep: str = "max", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when all their bytes are; null counts as empty, and other columns of `docs` play no part.
    Of equal texts the row with the largest doc_id (`keep="min"`: the smallest) stays. A null doc_id owns a
    text only if no row with an id has it. Rows that repeat an id and a text are counted, and all of them are
    marked as kept if their id owns the text. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")) \
        .withColumn("text_sha256", F.sha2("text", 256))
    merged = texts.select(F.col("text").cast("binary").alias("bytes"), "text_sha256", "doc_id") \
        .mapInArrow(_merge_own_rows(keep, trie_bytes // 2), "bytes binary, digest string, owner long, copies long")
    dealt = merged.repartition(partitions(docs.sparkSession), F.length("bytes"), F.xxhash64("bytes"))
    owners = dealt.mapInArrow(_repeated(keep, trie_bytes), "text_sha256 string, keep_id long, group_size long")
    # Texts without a repeat own themselves, so only owners of groups travel to the join.
    single = F.col("group_size").isNull()
    return texts.select("doc_id", "text_sha256").join(owners, "text_sha256", "left").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
