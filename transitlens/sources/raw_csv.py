"""Ingest of the raw ';'-separated stop export into the raw feed table.

The export is UTF-8 with a byte-order mark, may name its first column `sDURAK_ID`, may carry extra columns,
and writes missing values as NA tokens (nulled later by the cleaning rules). Records are numbered in
file order for lineage, the first data record of the first file being 2. The numbering is distributed:
each record gets its file, the start offset of its split and a scan-order id; records are numbered within
their split, and each split is offset by the sizes of the splits before it, so no rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from transitlens.operators.numbering import sequential_ids

# Export column names, in export order, and the name each takes in the raw feed table.
EXPORT_COLUMNS = {
    "DURAK_ID": "durak_id",
    "DURAK_ADI": "durak_adi",
    "ENLEM": "enlem",
    "BOYLAM": "boylam",
    "DURAKTAN_GECEN_HATLAR": "duraktan_gecen_hatlar",
}
# Header spellings seen in exports for the same column.
HEADER_ALIASES = {"sDURAK_ID": "DURAK_ID"}


def _headers(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(_file, _names): each file's column names, in order.

    The header is the first line that names all required columns; other lines are only scanned for those names.
    """
    spellings = [(F.lit(spelling), F.lit(name)) for spelling, name in HEADER_ALIASES.items()]
    written = F.transform(F.split(F.translate("value", "\ufeff\"\r", ""), ";"), lambda n: F.trim(n))
    names = F.transform(written, lambda n: F.coalesce(*[F.when(n == spelling, name) for spelling, name in spellings], n))
    wanted = F.array(*[F.lit(c) for c in EXPORT_COLUMNS])
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("at"), names.alias("names")) \
        .where(F.size(F.array_except(wanted, "names")) == 0).groupBy("_file").agg(F.min_by("names", "at").alias("_names"))


def read_raw_feed(spark: SparkSession, paths: list[str] | str, multiline: bool = True) -> DataFrame:
    """Read one or more export files into (source_row_number, durak_id, ..., duraktan_gecen_hatlar).

    Cells are read as text with no null detection, so NA tokens survive for the cleaning rules. Each file is read by
    its own header, so files may order their columns differently. A file without the required columns raises at
    once. A record with more fields than its header makes any job that reads the feed fail, whatever columns it
    selects, instead of being cut silently. Quoted line breaks are part of their cell; for large files known to have
    none, `multiline=False` lets a file be read in several splits.
    """
    reader = (
        spark.read.option("header", True).option("sep", ";").option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8").option("inferSchema", False).option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    headers = _headers(spark, paths)
    files = spark.read.text(paths).select(F.col("_metadata.file_path").alias("_file")).distinct()
    unread = files.join(headers, "_file", "left_anti").first()
    if unread:
        raise ValueError(f"raw export {unread[0]} lacks a header with the columns {list(EXPORT_COLUMNS)}")
    width = headers.agg(F.max(F.size("_names"))).first()[0] or len(EXPORT_COLUMNS)
    # One spare column past the longest header catches records with too many fields.
    positions = StructType([StructField(f"_c{i}", StringType()) for i in range(width + 1)])
    raw = reader.schema(positions).option("enforceSchema", True).csv(paths)
    located = raw.select(
        F.array(*positions.names).alias("_cells"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_scan"),
    ).join(headers, "_file")
    too_many = F.exists(F.slice("_cells", F.size("_names") + 1, width + 1), lambda cell: cell.isNotNull())
    checked = located.where(F.when(too_many, F.raise_error(F.concat(
        F.lit("export record has more fields than its header: "), F.col("_file"))).cast("boolean")).otherwise(True))
    named = checked.select("_file", "_block", "_scan", *[
        F.get("_cells", F.array_position("_names", F.lit(source)).cast("int") - 1).alias(name) for source, name in EXPORT_COLUMNS.items()])
    numbered = sequential_ids(
        named, [F.col("_file"), F.col("_block"), F.col("_scan")], [F.col("_file"), F.col("_block")], "_n"
    )
    return numbered.select((F.col("_n") + F.lit(1)).alias("source_row_number"), *EXPORT_COLUMNS.values())
