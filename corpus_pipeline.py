"""A corpus of web documents turned into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run``
writes it as Parquet and gives the next stage what it reads back.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import line_dedup, ngram_join, packing, personal_data, quality
from cardledger.llm.components import temporary_tables, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    judged = quality.judge(quality.document_features(docs))
    # A filter on the verdict would be moved below the steps that lead to it, and
    # repeat each of them wherever a later one uses it.
    kept = judged.select(F.explode(F.when(F.col("kept"), F.array("source_row"))).alias("row"))
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that many sites share from all documents but the first."""
    return line_dedup.remove_boilerplate(docs).drop("n_removed_lines").withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, the one with the smallest
    id.  Rows count as documents of their own even where they share an id."""
    numbered = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    groups = ngram_join.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "document.text"), n=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    rows = written(groups.join(numbered.select("row", "document.doc_id"), "row"), "duplicate-groups")
    first = rows.groupBy("group").agg(F.min(F.struct("doc_id", "row"))["row"].alias("first"), F.count("*").alias("n"))
    dropped = rows.join(written(first.where("n > 1"), "first-copies"), "group").where("row <> first").select("row")
    return numbered.join(written(dropped, "dropped-copies"), "row", "left_anti").select("document.*")


def personal_data_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    candidates = written(personal_data.candidate_spans(docs), "personal-data")
    model = personal_data.train_classifier(candidates)
    masked = personal_data.mask(personal_data.find_personal_data(candidates, model))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 2,048 ids, one row per piece of a document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(written(packing.cut_documents(docs, tokenizer, end_id=0), "pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("n-gram Jaccard join", near_duplicates),
    ("personal data", personal_data_masking),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with temporary_tables() as keep:
            docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
