"""Parquet tables of a data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table.  Known tables are read with their declared schema, so
    a file with a drifted type fails loudly instead of changing the plan."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    df = reader.parquet(table_path(data_dir, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).cards``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables and
    stream checkpoints: the session's ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  A single-machine session
    (``local`` master) without it gets a fresh temporary folder, which is
    then recorded in the session so later calls agree.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    value = tempfile.mkdtemp(prefix="cardledger-")
    spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "cardledger", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read back, so that later steps
    neither compute it again nor depend on the executors that did."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
