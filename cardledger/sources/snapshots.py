"""Versioned table snapshots in a folder, committed together.

A keyed update never overwrites the files the plan is reading: it writes
every changed table of one commit under a new version folder and then
writes a ``_COMMITTED`` marker, the last step.  Readers take the newest
committed version, so a job that dies part-way leaves no half-applied
commit visible and a retried job simply writes another version.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def commit_tables(spark: SparkSession, base: str, tables: dict[str, DataFrame], fmt: str = "parquet") -> str:
    """Write ``tables`` as one new committed version under ``base``;
    returns the version folder."""
    version = os.path.join(base, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    for name, df in tables.items():
        df.write.format(fmt).save(os.path.join(version, name))
    p, fs = _fs(spark, os.path.join(version, MARKER))
    fs.create(p, False).close()
    return version


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version folder under ``base``, or None."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True
    )
    for name in names:
        marker, _ = _fs(spark, os.path.join(base, name, MARKER))
        if fs.exists(marker):
            return os.path.join(base, name)
    return None


def read_committed(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    version = latest_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.format(fmt).load(os.path.join(version, name))
