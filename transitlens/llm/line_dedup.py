"""Boilerplate lines: lines that many sites share are removed from all documents but one.

The spread of a line is the number of distinct sites that carry it. One HyperLogLog sketch per line hash is built
where the rows lie and merged by the aggregation, so a line that every document carries costs one sketch per
task. Lines whose estimate lies near the threshold are counted exactly; the others are far enough from it. Very
short lines also repeat by chance, so they go only where they stand next to a line that goes.
Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.documents import text_of
from transitlens.session import materialize


#: Letters of scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _trim(line: Column) -> Column:
    """The line without outer spaces and tabs, and without the other half of its line end."""
    return F.trim(line, F.lit(" \t\r"))


def _key(line: Column) -> Column:
    """96 bits of hash of the trimmed line, which tell apart the lines of a very large corpus."""
    line = _trim(line)
    return F.struct(F.xxhash64(line).alias("h"), F.hash(line).alias("g"))


def boilerplate(lines: DataFrame, least_sites: int, sketch_bits: int = 10) -> DataFrame:
    """(key, owner): keys of lines on at least `least_sites` sites, and the smallest doc_id that has the line.

    `lines` has key, site and doc_id. A sketch with 2^b buckets errs by about 1.04 / sqrt(2^b); estimates
    within four such errors of the threshold, and at least one site, are settled by an exact count.
    """
    spread, _ = materialize(
        lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"),
                                 F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("uses"))
        .where(F.col("uses") >= least_sites), "line-spread")
    margin = max(1.0, 4 * 1.04 / 2 ** (sketch_bits / 2) * least_sites)
    far = spread.where(F.col("sites") > least_sites + margin).select("key", "owner")
    near = spread.where(F.abs(F.col("sites") - least_sites) <= margin).select("key", "owner")
    counted = lines.select("key", "site").join(near, "key").distinct().groupBy("key") \
        .agg(F.min("owner").alias("owner"), F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= least_sites)
    return materialize(far.unionByName(counted.select("key", "owner")), "boilerplate-lines")[0]


def _is_long(line: Column, least_words: int) -> Column:
    """Whether the line has at least `least_words` words; two letters count as one where words are not spaced."""
    return (F.size(F.split(_trim(line), "[ \\t]+")) >= least_words) | line.rlike(f"^(?:[^{UNSPACED}]*+[{UNSPACED}]){{{2 * least_words}}}")


def _kept(lines: Column, keys: Column, short: Column) -> Column:
    """`lines` without those in `keys`, and without those in `short` that only such or blank lines part from them.

    Each line becomes a letter (r removed, s short, b blank, k kept), so that runs of them are found by pattern.
    """
    letters = F.array_join(F.transform(F.transform(lines, _key), lambda key: F.when(F.array_contains(keys, key), "r")
                                       .when(F.array_contains(short, key), "s").when(key == _key(F.lit("")), "b").otherwise("k")), "")
    letters = F.regexp_replace(letters, r"(?:(?<=r)|(?!^)\G)(b*+)s", "$1r")
    letters = F.regexp_replace(letters, r"s(?=[bs]*+r)", "r")
    marked = F.arrays_zip(lines.alias("line"), F.split(letters, "").alias("letter"))
    return F.transform(F.filter(marked, lambda m: m["letter"] != "r"), lambda m: m["line"])


def without_boilerplate(docs: DataFrame, least_sites: int = 3, least_words: int = 3, site: str = "source") -> DataFrame:
    """`docs` with boilerplate lines taken out of `text`, and `removed_lines`, the number of lines taken out.

    A line is boilerplate if it has at least `least_words` words and at least `least_sites` sites carry it;
    the document with the smallest doc_id among those that have it keeps it. A shorter line on as many sites is
    taken out wherever it stands next to a line taken out, blank lines aside. Every row stays, with its columns,
    even if its text becomes empty. A null text stays null, a null site counts as one site, and rows that repeat
    an id are treated as one document. Lines in rows without an id are always removed if boilerplate.
    An existing column `removed_lines` is replaced. An empty table gives no rows.
    """
    found = docs.select(F.col("doc_id"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.explode(F.split(text_of(), "\n")).alias("line")) \
        .where(_trim(F.col("line")) != "") \
        .select(_key(F.col("line")).alias("key"), "site", "doc_id", _is_long(F.col("line"), least_words).alias("long"))
    shared = boilerplate(found, least_sites)
    removed = found.select("key", "doc_id", "long").join(shared, "key") \
        .where(~F.col("long") | ~F.col("doc_id").eqNullSafe(F.col("owner"))) \
        .groupBy("doc_id").agg(F.collect_set(F.when(F.col("long"), F.col("key"))).alias("keys"),
                               F.collect_set(F.when(~F.col("long"), F.col("key"))).alias("short")).where(F.size("keys") > 0)

    rows = docs.select(F.struct("*").alias("row")).join(
        removed.select(F.col("doc_id").alias("id"), "keys", "short"), F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
    lines = F.split("row.text", "\n")
    kept = F.when(F.col("keys").isNotNull(), _kept(F.col("lines"), F.col("keys"), F.col("short"))).otherwise(F.col("lines"))
    cleaned = rows.select("row", "keys", "short", lines.alias("lines")).select("row", "lines", kept.alias("kept"))
    columns = [F.array_join("kept", "\n").alias("text") if c == "text" else F.col("row")[c].alias(c)
               for c in docs.columns if c != "removed_lines"]
    return cleaned.select(*columns, F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("removed_lines"))
