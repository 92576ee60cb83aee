"""The previous row of each key in order, computed without gathering a key.

A window ``lag`` over ``partitionBy(key)`` sends every row of a key to one
task.  Here the rows are range-partitioned on ``(key, order...)``, so a busy
key is spread over many partitions, and written with their partition and place.
A row's previous row is then the one before it in the same partition or, for a
partition's first row, the last row of the partition before it.  Those last rows,
one per partition, are joined back by broadcast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import run_dir


def with_previous(
    df: DataFrame, key: str, order: list[str], values: list[str], partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``prev_<v>`` for each of ``values`` (the previous row's
    value within the same ``key``, rows ordered by the ``order`` columns
    ascending with nulls first) and ``has_prev``.  ``order`` must make rows
    of a key totally ordered for a deterministic result."""
    spark = df.sparkSession
    sort_cols = [F.col(c).asc_nulls_first() for c in [key, *order]]
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *sort_cols).sortWithinPartitions(*sort_cols)
    path = os.path.join(run_dir(spark, "ordered"), "rows")
    # The partition number must not depend on a second run of the exchange.
    ranged.select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    seen = F.struct(F.col("row").getField(key).alias("key"), *[F.col("row").getField(v).alias(v) for v in values])
    last = stored.groupBy("part").agg(F.max_by(seen, "place").alias("last"))
    boundaries = last.select("part", F.lag("last").over(Window.orderBy("part")).alias("boundary"))
    inside = F.lag(seen).over(Window.partitionBy("part").orderBy("place"))
    # One row per partition.
    joined = stored.withColumn("inside", inside).join(F.broadcast(boundaries), "part")
    before = F.coalesce("inside", "boundary")
    found = joined.withColumn("before", F.when(before["key"] == F.col("row").getField(key), before))
    return found.select(
        "row.*", *[F.col("before").getField(v).alias(f"prev_{v}") for v in values], F.col("before").isNotNull().alias("has_prev")
    )
