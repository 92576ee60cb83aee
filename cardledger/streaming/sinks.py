"""Idempotent micro-batch sinks.

Every micro-batch writes into its own ``batch=<id>`` folder with overwrite
mode, so a batch the engine retries replaces its own earlier attempt and
never appends twice.  Tables that are updated by key (live balances,
running aggregates) are kept as such a log of per-batch rows and read back
by reducing each key to its newest row.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def read_log(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """All batches of a log; an empty frame (with ``schema``) before the
    first batch."""
    try:
        return spark.read.parquet(base)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def newest_per_key(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Reduce a log to the newest row of each key by ``order`` (one
    partial aggregate, no window)."""
    values = [c for c in log.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_n")
    return log.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in order + values])


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer: DataStreamWriter, rocks_db_session: SparkSession | None = None) -> None:
    """Run a prepared stream over all available input, then stop.  Given its
    session, the query keeps its state in RocksDB."""
    spark = rocks_db_session
    before = spark and spark.conf.get(_STATE_STORE)
    if spark:
        spark.conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        # A query takes its settings along when it starts.
        q = writer.trigger(availableNow=True).start()
    finally:
        if spark:
            spark.conf.set(_STATE_STORE, before)
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err
