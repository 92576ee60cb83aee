"""Header CSV files with a declared schema.

The options make a write-then-read round trip lossless: doubled quotes as
the escape, no trimming of leading or trailing blanks, multi-line values,
and null written as an unquoted empty field while ``''`` is written as
``""``.  On reading, the parser's null marker is a text that holds NUL
characters, so only an unquoted empty field maps to null and a quoted empty
field stays ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

# What an unquoted empty field reads as before it becomes null.
READ_NULL_MARKER = "\u0000null\u0000"


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` (``columns`` in that order) as a header CSV folder."""
    out = df.select(*columns) if columns else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV folder with an explicit schema (no inference)."""
    return (
        spark.read.schema(schema)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("emptyValue", "lineSep", "nullValue")})
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
