"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, runs one operator over a whole
table with production settings and returns one row per item.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import run_dir, table_path
from . import byte_bpe, embedding_dedup, lexical_search, license_scan, line_dedup, ngram_join, packing, quality, secret_scan
from . import token_files, url_filter
from . import personal_data as pii
from .components import written


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it
    is kept."""
    features = quality.document_features(_table(spark, data_dir, "documents"))
    return quality.judge(features).drop("char_shares", "word_shares", "source_row")


def _digest(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, and the spans found."""
    docs = _table(spark, data_dir, "documents")
    candidates = written(pii.candidate_spans(docs).drop("source_row"), "personal-data")
    found = pii.find_personal_data(candidates, pii.train_classifier(candidates))
    return found.select(
        "doc_id", *[_count("base", k) for k in pii.KINDS], F.sha2(_digest(F.col("base")), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, and the spans found."""
    candidates = written(secret_scan.candidate_spans(_table(spark, data_dir, "documents")), "secrets")
    found = secret_scan.find_secrets(candidates, secret_scan.text_limits(candidates))
    return found.select(
        "doc_id", *[_count("base", k) for k in ("assign", "access", "hex")],
        F.sha2(_digest(F.col("base")), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return line_dedup.remove_boilerplate(_table(spark, data_dir, "documents"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def _vocabulary(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 %."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"), n=3, percent=90)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as flat token files, and each document's place and
    checksum as read back from them."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), folder, end_id=2)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.93 or more, one kept of each
    group."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as
    checksums of the ids and of the decoded bytes."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: the place of each
    piece and a checksum of its ids."""
    docs = _table(spark, data_dir, "documents")
    pieces = packing.cut_documents(docs, _vocabulary("byte_bpe_50k.json"), end_id=0)
    # Packing needs no ids, so only their checksums are kept for it.
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(written(digests, "pieces"))


#: Which sites to take pages from, by host and path.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its address, and the rule that says so."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, SITE_RULES)).drop("url")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
