"""Batch queries over the raw topic feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feed as fd
from ..sources.tables import Tables


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid topic messages decoded into typed transactions."""
    return fd.decode_feed(Tables(spark, data_dir).transaction_feed)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that cannot be authorised, with the first reason."""
    return fd.feed_rejects(Tables(spark, data_dir).transaction_feed)


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late messages arrive relative to their event time, by bucket."""
    lat = fd.lateness(fd.classify(Tables(spark, data_dir).transaction_feed))
    return lat.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("messages"),
        F.floor(F.max("lag_micros") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )
