import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardledger.operators.ordered import with_previous


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_previous_row_equals_window_lag_with_a_hot_key(spark, partitions):
    # Made-up rows: key 1 holds most rows, so it spans several range partitions.
    rows = [(1, i, i * 10) for i in range(500)] + [(k, i, k * i) for k in range(2, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = with_previous(df, "k", ["o"], ["v"], partitions=partitions)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    g = sorted((r.k, r.o, r.prev_v, r.has_prev) for r in got.collect())
    w = sorted((r.k, r.o, r.prev_v, r.prev_v is not None or r.o > 0) for r in want.collect())
    assert g == w


def test_hot_key_is_spread_over_partitions(spark):
    rows = [(1, i, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = with_previous(df, "k", ["o"], ["v"], partitions=8)
    per_part = got.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1
    assert got.where(~F.col("has_prev")).count() == 1
