"""Removal of boilerplate lines that appear on many sites.

How many distinct sites carry a line is estimated with HyperLogLog sketches
that merge by aggregation.  Only lines whose estimate lies near the threshold
get an exact distinct count.  The first copy of a boilerplate line (smallest
document id, then position) stays, so no content leaves the corpus.

Lines of any length count; blank lines stay.  Null and empty texts stay as they
are; a null site counts as no site; repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text as T
from .components import written

#: Standard error of a sketch with 2**12 registers, and how many of them
#: an estimate may be off.
SKETCH_BITS = 12
ERRORS = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _row_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(F.coalesce(doc_id.cast("string"), F.lit("null")), text)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank."""
    return (
        docs.select(
            "doc_id", "source", _row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
            F.posexplode(F.split("text", "\n")).alias("pos", "line"),
        )
        .where(F.col("line").rlike(T.NOT_SPACE))
        .select("doc_id", "source", "row_key", "pos", F.xxhash64(F.trim("line")).alias("line_key"))
    )


def boilerplate_lines(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: ``line_key`` and
    ``first``, the document id and position of the copy that stays."""
    lines = _lines(docs)
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS)))
    spread = written(
        lines.groupBy("line_key")
        .agg(sketch.alias("sites"), F.min(F.struct("doc_id", "pos")).alias("first"))
        .where(F.col("sites") >= F.floor(F.lit(min_sites * (1 - ERRORS)))),
        "line-spread",
    )
    near = F.col("sites") <= F.ceil(F.lit(min_sites * (1 + ERRORS)))
    exact = (
        lines.join(spread.where(near).select("line_key"), "line_key", "left_semi")
        .groupBy("line_key")
        .agg(F.countDistinct("source").alias("exact_sites"))
        .where(F.col("exact_sites") >= min_sites)
    )
    return (
        spread.join(exact, "line_key", "left")
        .where(~near | F.col("exact_sites").isNotNull())
        .select("line_key", "first")
    )


def remove_boilerplate(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """``docs`` with all its columns, boilerplate lines cut from ``text``, and
    a last column ``n_removed_lines``."""
    # A written table has a known size: Spark broadcasts it, or can split the
    # copies of a very common line among tasks.
    boilerplate = written(boilerplate_lines(docs, min_sites), "boilerplate-lines")
    hits = (
        _lines(docs)
        .join(boilerplate, "line_key")
        .where(~F.struct("doc_id", "pos").eqNullSafe(F.col("first")))
        .groupBy("row_key")
        .agg(F.collect_set("pos").alias("cut"))
    )
    rows = docs.select(F.struct("*").alias("r"), _row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    left = F.filter(F.split("r.text", "\n"), lambda line, pos: ~F.array_contains(F.col("cut"), pos))
    text = F.when(F.col("cut").isNull(), F.col("r.text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == "text" else F.col("r").getField(c).alias(c) for c in docs.columns]
    removed = F.coalesce(F.size("cut"), F.lit(0)).alias("n_removed_lines")
    return rows.join(hits, "row_key", "left").select(*columns, removed)
