"""Writers for model tables (Parquet), reports (CSV) and summaries (JSON Lines).

Every writer replaces its target folder (mode overwrite), so a rerun leaves exactly one copy. Row counts
are taken with an Observation during the write, in the same pass, rather than by a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at `path` with `df`; return the number of rows written."""
    observed, obs = _observed(df)
    observed.write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_report(df: DataFrame, path: str, sep: str = ",", headers: dict[str, str] | None = None) -> int:
    """Replace the CSV report at `path` (header, UTF-8, values written untrimmed); return rows written.

    `headers` chooses columns, in order, and names each in the file. Such files go to other programs, so every cell
    is quoted and any reader finds it as it was.
    """
    if headers:
        df = df.select(*[F.col(c).alias(shown) for c, shown in headers.items()])
    observed, obs = _observed(_csv_ready(df))
    (observed.write.mode("overwrite")
     .option("header", True).option("sep", sep).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("quoteAll", bool(headers))
     .csv(path))
    return int(obs.get["rows"])


def write_json_report(df: DataFrame, path: str) -> int:
    """Replace the JSON Lines report at `path`; return rows written."""
    observed, obs = _observed(df)
    observed.write.mode("overwrite").json(path)
    return int(obs.get["rows"])
