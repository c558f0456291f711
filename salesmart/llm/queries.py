"""The corpus operations with production parameters over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    contamination,
    filter_audit,
    licences,
    likelihood,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_text,
    resharding,
    source_divergence,
    toxicity,
    web_archives,
)
from salesmart.session import new_work_dir

SHARDS = 16
SEQUENCE_TOKENS = 4096
CAPTURED = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether the id's hash falls into the fold kept for testing; rows without an id do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    held_out = _in_fold(3, 1)
    scored = quality.score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moves documents from shards by source, of very different sizes, to 16 shards of equal bytes."""
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(SHARDS))
    moved = resharding.reshard(_table(spark, sf_dir, "documents"), by_source, SHARDS)
    checked = moved.files.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", "row")
    return resharding.with_slots(checked).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    found = neighbours.nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    return near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    cut = repeated_text.remove_repeated_text(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return licences.find_licences(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages as web archives, reads them back and reports each page's record."""
    path = new_work_dir(spark, "web-archives")
    web_archives.write_archives(_table(spark, sf_dir, "pages"), path, CAPTURED)
    page = r"<urn:page:(.*)>"
    revisit = F.col("record_type") == "revisit"
    return web_archives.read_archives(spark, path).select(
        F.regexp_extract("record_id", page, 1).try_cast("bigint").alias("page_id"),
        F.when(revisit, F.col("payload_bytes")).otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(web_archives.sha1_base32(F.col("payload"))).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("bigint").alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, whole or edited."""
    return contamination.find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    held_out = _in_fold(5, 0)
    scored = toxicity.score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    return filter_audit.audit_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's typical words."""
    return source_divergence.source_divergence(_table(spark, sf_dir, "documents"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out from training."""
    scored = likelihood.score_likelihood(_table(spark, sf_dir, "documents"), tokenizer_file(), ~_in_fold(10, 0))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *columns)
