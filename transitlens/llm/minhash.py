"""Document fingerprints by one-permutation MinHash, with densification and b-bit codes.

Every word shingle is hashed once. The hash's top bits choose one of 2^k bins, and each bin keeps its smallest
hash. An empty bin borrows from the first filled bin in a fixed random order of its own (optimal densification),
so like texts borrow alike. Of each bin only the low bits are stored; two unequal bins agree in b bits by
chance with probability 2^-b, which `likeness` corrects for. Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.documents import partitions, text_of


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column, bin_bits: int = 7, stored_bits: int = 8, shingle: int = 5) -> Column:
    """Hex fingerprint of a text: 2^bin_bits codes of `stored_bits` (4 or 8) bits.

    Words are split at ASCII white space; a text with fewer words than a shingle is one shingle, also an empty one.
    """
    bins, digits = 1 << bin_bits, stored_bits // 4
    codes = F.array(*[F.lit(f"{code:0{digits}X}") for code in range(1 << stored_bits)])
    # The first bins that each bin borrows from, in turn.
    order = Random(bins)
    lenders = [F.array(*[F.lit(order.randrange(bins)) for _ in range(bins)]) for _ in range(8)]

    def shingles(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (shingle - 1), F.lit(1)))
        return F.transform(starts, lambda first, i: F.shiftrightunsigned(
            F.xxhash64(first, *[F.get(words, i + k) for k in range(1, shingle)]), 1))

    def bin_of(hashed: Column) -> Column:
        return F.shiftright(hashed, 63 - bin_bits).cast("int")

    def smallest(hashes: Column) -> Column:
        """The first hash of each filled bin; sorting puts the hashes of a bin side by side, smallest first."""
        return F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1))))

    def in_place(filled: Column) -> Column:
        """One hash for each bin, null where the bin is empty."""
        return F.when(F.size(filled) == bins, filled).otherwise(_let(
            F.transform(filled, bin_of), lambda numbers: F.transform(
                F.sequence(F.lit(0), F.lit(bins - 1)), lambda at: F.get(filled, F.array_position(numbers, at).cast("int") - 1))))

    def densified(slots: Column, filled: Column) -> Column:
        def last_resort(at: Column) -> Column:
            """For texts with few filled bins: the filled bin that comes first in the order of this bin."""
            return F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(at, bin_of(h)).alias("turn"), h.alias("h"))))["h"]

        return F.transform(slots, lambda h, at: F.coalesce(
            h, *[F.get(slots, F.get(lender, at)) for lender in lenders], last_resort(at)))

    def packed(values: Column) -> Column:
        return F.array_join(F.transform(values, lambda h: F.get(codes, h.bitwiseAND(F.lit((1 << stored_bits) - 1)).cast("int"))), "")

    words = F.transform(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    return _let(words, lambda w: _let(F.sort_array(shingles(w)), lambda h: _let(
        smallest(h), lambda f: _let(in_place(f), lambda slots: packed(densified(slots, f))))))


def likeness(a: Column, b: Column, stored_bits: int = 8) -> Column:
    """Estimated share of common shingles (Jaccard similarity, 0 to 1) of two fingerprints."""
    digits, chance = stored_bits // 4, 2.0 ** -stored_bits
    codes = F.sequence(F.lit(1), F.length(a), F.lit(digits))
    same = F.size(F.filter(codes, lambda at: F.substr(a, at, F.lit(digits)) == F.substr(b, at, F.lit(digits))))
    return F.greatest(F.lit(0.0), (same / F.size(codes) - chance) / (1 - chance))


def with_next(rows: DataFrame, columns: list[str], ranges_per_partition: int = 3) -> DataFrame:
    """`rows` with next_<column>: the values of the row that follows in descending doc_id; the first follows the last.

    Ids are cut into ranges of about equal numbers of rows, and each range is a window of its own. The first row
    of a range is copied into the range before it, so no window spans the table. Rows with equal ids follow each
    other in the order of their columns; a null id comes last.
    """
    spark = rows.sparkSession
    ranges = partitions(spark) * ranges_per_partition
    cuts = rows.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0] or []
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]).cast("array<long>")
    placed = rows.withColumn("_range", F.size(F.filter(bounds, lambda c: c < F.col("doc_id")))).withColumn("_guest", F.lit(0))
    # One row per range, of which there are a few for each partition.
    firsts = placed.groupBy("_range").agg(F.max("doc_id").alias("first")).orderBy(F.desc("_range")).collect()
    if not firsts:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    host = {b["first"]: a["_range"] for a, b in zip([firsts[-1], *firsts], firsts, strict=False)}
    target = F.lit(None).cast("int")
    known = {k: v for k, v in host.items() if k is not None}
    if known:
        target = F.element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), F.col("doc_id"))
        guests = rows.where(F.col("doc_id").isin(list(known)))
    if None in host:
        guests = rows.where(F.col("doc_id").isNull())
        target = F.lit(host[None])
    guests = guests.withColumn("_range", target).withColumn("_guest", F.lit(1))
    follows = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("doc_id"), *columns)
    return placed.unionByName(guests).select("*", *[F.lead(c).over(follows).alias(f"next_{c}") for c in columns]) \
        .where(F.col("_guest") == 0).drop("_range", "_guest")


def with_borrowed_ending(docs: DataFrame, **options) -> DataFrame:
    """Fingerprints of texts, of edited copies and of the next documents, with how alike they are.

    (doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next). The edited copy has
    the last third of its characters replaced by as many from the start of the next document in descending
    doc_id, or by all it has. Null texts count as empty. Options go to `fingerprint`.
    """
    stored = options.get("stored_bits", 8)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")) \
        .withColumn("fingerprint", fingerprint(F.col("text"), **options))
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = with_next(rows, ["text", "fingerprint"]).select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substr("text", F.lit(1), n_chars - third), F.substr("next_text", F.lit(1), third)).alias("edited_text"))
    return edited.withColumn("edited_fingerprint", fingerprint(F.col("edited_text"), **options)).select(
        "doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint"), stored).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint"), stored).alias("near_next"))
