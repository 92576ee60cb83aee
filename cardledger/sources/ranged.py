"""Master tables kept in ranges of their key, so that a small export rewrites only
the ranges it touches.

A table is partitioned by ``key_range``, the key divided by a fixed width.  An
update writes the changed ranges to the shared folder first and then lets Spark
replace these partitions; all others keep their files.  Updates carry absolute
values, so one that broke off can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.updates import apply_updates
from .tables import stored

RANGE = "key_range"


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / width).cast("long")


def _write(df: DataFrame, path: str) -> None:
    writer = df.repartition(RANGE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(RANGE).parquet(path)


def write_ranges(table: DataFrame, path: str, key: str, width: int = 1_000_000) -> None:
    """Write ``table`` in ranges of ``width`` keys; ranges that it does not reach
    stay as they are."""
    _write(table.withColumn(RANGE, _range(key, width)), path)


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(RANGE)


def update_ranges(spark: SparkSession, path: str, updates: DataFrame, key: str, columns: list[str], width: int = 1_000_000) -> list[int]:
    """Apply ``updates`` to the table at ``path`` as ``apply_updates`` does, within
    the ranges of their keys.  Returns these ranges, of those that the table has."""
    table = spark.read.parquet(path)
    # At most one row per partition of the table.
    touched = updates.select(_range(key, width).alias(RANGE)).distinct().join(table.select(RANGE).distinct(), RANGE)
    ranges = sorted(row[RANGE] for row in touched.collect())
    if ranges:
        part = table.where(F.col(RANGE).isin(ranges))
        _write(stored(apply_updates(part, updates, key, columns), "changed-ranges"), path)
    return ranges
