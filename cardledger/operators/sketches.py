"""Bounded-memory summaries.

Heavy hitters use mergeable Misra-Gries summaries: each partition streams
its Arrow batches through a summary of at most ``k`` counters (each batch
is counted with numpy, merged in, and the counters are reduced by the
(k+1)-th largest value whenever more than ``k`` remain).  A partition's
counters undercount by at most ``n_p / (k + 1)``, so summing the
partition summaries per key undercounts any key by at most ``n / (k + 1)``.
Only ``k`` rows per partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..runtime import ensure_importable
from ..sources.tables import stored


def _reduce(keys: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(keys) <= k:
        return keys, counts
    cut = np.partition(counts, len(counts) - (k + 1))[len(counts) - (k + 1)]
    keep = counts > cut
    return keys[keep], counts[keep] - cut


def misra_gries_batches(batches: Iterator, column: str, k: int) -> Iterator:
    """``mapInArrow`` body: one summary per partition, emitted as rows of
    ``key, count`` plus one row with a null key holding the partition's
    row count."""
    import pyarrow as pa

    keys = np.empty(0, dtype=np.int64)
    counts = np.empty(0, dtype=np.int64)
    n = 0
    for rb in batches:
        col = rb.column(column)
        valid = col.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
        n += len(valid)
        if len(valid) == 0:
            continue
        u, c = np.unique(valid, return_counts=True)
        allk = np.concatenate([keys, u])
        allc = np.concatenate([counts, c.astype(np.int64)])
        uk, inv = np.unique(allk, return_inverse=True)
        keys, counts = _reduce(uk, np.bincount(inv, weights=allc).astype(np.int64), k)
    out_keys = pa.array(list(keys.tolist()) + [None], pa.int64())
    out_counts = pa.array(list(counts.tolist()) + [n], pa.int64())
    yield pa.RecordBatch.from_arrays([out_keys, out_counts], names=["key", "count"])


def heavy_hitters(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Keys holding more than ``share`` of the non-null values of ``column``,
    with estimates within ``error`` (a fraction of n).  Keys at or below
    ``share - 2 x error`` are never reported.  Returns ``key, est``."""
    ensure_importable(df.sparkSession)
    k = int(np.ceil(1.0 / error))
    schema = StructType([StructField("key", LongType(), True), StructField("count", LongType(), True)])
    summaries = df.select(F.col(column).cast("long").alias(column)).mapInArrow(
        lambda it: misra_gries_batches(it, column, k), schema
    )
    # Stored, so that counting all rows takes no second pass.
    totals = stored(summaries.groupBy("key").agg(F.sum("count").alias("count")), "heavy-hitters")
    n = totals.where("key IS NULL").select("count").first()[0]
    # Estimates undercount by at most error x n; report above the midpoint
    # between the two thresholds.
    threshold = F.lit(n * (share - error))
    return totals.where(F.col("key").isNotNull() & (F.col("count").cast("double") > threshold)).select(
        "key", F.col("count").cast("double").alias("est")
    )
