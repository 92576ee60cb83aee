"""Streaming queries over the transactions topic.  Each runs the stream over
all available messages into a fresh run folder and returns its result as
a batch DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.feed import message_fields
from ..sources.tables import Tables, run_dir, table_path
from ..sources.topic import feed_stream
from ..streaming import jobs
from ..streaming.balances import live_cards


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream(spark, table_path(data_dir, "transaction_feed"))


def run_stream_authorization(spark: SparkSession, data_dir: str) -> jobs.StreamPaths:
    t = Tables(spark, data_dir)
    paths = jobs.StreamPaths(run_dir(spark, "stream-authorize"))
    jobs.run_authorization(spark, _feed(spark, data_dir), t.cards, t.customers, paths)
    return paths


def authorization_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorise the topic in arrival order per card; returns the ledger."""
    paths = run_stream_authorization(spark, data_dir)
    return jobs.read_ledger(spark, paths)


def stream_balance_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live card table after the stream: each card's last accepted
    streamed balance, else its opening balance."""
    paths = run_stream_authorization(spark, data_dir)
    cards = Tables(spark, data_dir).cards
    return live_cards(spark, cards, paths.balance_log).select("card_id", "current_balance")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid topic message with its card's limit, balance and ZIPs."""
    t = Tables(spark, data_dir)
    return jobs.run_enrich(spark, _feed(spark, data_dir), t.cards, t.customers, run_dir(spark, "stream-enrich"))


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed messages and amounts per UTC event hour, late ones included."""
    return jobs.run_aggregate(
        spark, jobs.hourly_volume(_feed(spark, data_dir)), ["window_start"], run_dir(spark, "stream-hourly")
    )


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with bursts of streamed activity: five or more valid messages
    within a one-hour event-time window (windows slide by 15 minutes)."""
    return jobs.run_aggregate(
        spark,
        jobs.card_velocity(_feed(spark, data_dir)),
        ["card_id", "window_start"],
        run_dir(spark, "stream-velocity"),
    )


def stream_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running streamed spend per merchant name."""
    return jobs.run_aggregate(
        spark, jobs.merchant_totals(_feed(spark, data_dir)), ["merchant_name"], run_dir(spark, "stream-merchants")
    )


def stream_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic messages per reason, as the stream runs."""
    return jobs.run_aggregate(
        spark, jobs.rejects_by_reason(_feed(spark, data_dir)), ["reason"], run_dir(spark, "stream-rejects")
    )


def feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic with repeated deliveries of a transaction id dropped: each
    id kept once at its lowest offset (a streaming aggregate whose state
    survives restarts), plus every message without a decodable id."""
    out = run_dir(spark, "feed-dedup")
    kept = jobs.run_aggregate(spark, jobs.first_deliveries(_feed(spark, data_dir)), ["transaction_id"], os.path.join(out, "kept"))
    passed = jobs.run_append(spark, jobs.passthrough_messages(_feed(spark, data_dir)), os.path.join(out, "passthrough"))
    return kept.select("topic_offset", "transaction_id", "value").unionByName(
        passed.select("topic_offset", "transaction_id", "value")
    )


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages whose card id or amount is only misprinted, mended and
    published again; read back from the topic they were sent to."""
    out = run_dir(spark, "replay")
    target = os.path.join(out, "topic")
    jobs.run_replay(spark, _feed(spark, data_dir), target, os.path.join(out, "checkpoint"))
    return message_fields(spark.read.parquet(target)).select("topic_offset", "card_id", "amount")
