"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import run_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables written in the innermost ``temporary_tables``.
_FOLDERS: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("folders", default=None)


@contextlib.contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Tables that ``written`` makes inside are removed at the end.  Gives a
    function like ``written`` for results, which stay (or last as long as a
    ``temporary_tables`` around this one)."""
    around, own = _FOLDERS.get(), []
    token = _FOLDERS.set(own)

    def keep(df: DataFrame, name: str) -> DataFrame:
        inside = _FOLDERS.set(around)
        try:
            return written(df, name)
        finally:
            _FOLDERS.reset(inside)

    try:
        yield keep
    finally:
        _FOLDERS.reset(token)
        for spark, folder in own:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the cluster's shared folder: read back, it no
    longer depends on earlier stages or on the executors that ran them.  The
    shuffle files behind it are of no more use, so Spark removes them at once."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    folders = _FOLDERS.get()
    if folders is not None:
        folders.append((spark, path))
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def _to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Relinks the neighbours of each node to the smallest node among them
    and itself: those above the node (``smaller_only`` false), or those below
    it and the node (true).  Edges are ``(a, b)`` with a > b."""
    if smaller_only:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = edges.unionByName(back).groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        pairs = back.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return pairs.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links reach) for all
    nodes of ``edges`` (two long columns ``a`` and ``b``); nodes without links
    are absent.  Every round moves links towards smaller nodes, until each
    component is a star around its smallest one."""
    now = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    state = None
    while True:
        # Equal sums over two rounds mean equal links.
        row = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or not row[0]:
            break
        state = tuple(row)
        now = written(_to_smallest(_to_smallest(now, False), True), "links")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
