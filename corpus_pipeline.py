"""Prepares a corpus for training: five stages, each written out and read again by the next.

``STAGES`` lists them in order.  A stage is a function of the session, the documents that its
predecessor kept, and the folder of the tables; all but the last return documents with their
columns.  Documents are judged one by one, also where they share an id or have none; only rows
that are equal in id and text share their fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import contamination, near_duplicates, packing, quality, repeated_text
from salesmart.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from salesmart.llm.staging import Staging

ROW = "document_row"
# Shorter matches are no reason to drop a document: a question of one word is in many texts.
LEAST_MATCHED_WORDS = 8


def with_row(docs: DataFrame) -> DataFrame:
    """Adds a key of id and text."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return with_row(docs).join(rejected.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier, trained on all labels, does not reject.

    Without labels of both kinds there is nothing to learn from, and all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    known = Staging(spark, "corpus-labels").write(with_row(docs).select("doc_id", ROW).join(labels, "doc_id").select(ROW, "quality"))
    if known.select("quality").distinct().count() < 2:
        return docs
    scored = quality.score_quality(with_row(docs), known, id_col=ROW)
    return without(docs, scored.where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    keyed = with_row(docs)
    groups = near_duplicates.near_duplicate_groups(keyed, id_col=ROW)
    return near_duplicates.keep_one_per_group(keyed, groups, id_col=ROW).select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that an earlier one holds."""
    cut = repeated_text.remove_repeated_text(docs, as_text=True).withColumn("text", F.col("kept"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, neither whole nor edited, on ``LEAST_MATCHED_WORDS`` or more."""
    found = contamination.find_contamination(with_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    return without(docs, found.where(F.col("last_word") - F.col("first_word") + 1 >= LEAST_MATCHED_WORDS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as token pieces, ids included, with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.write(stage(spark, docs, sf_dir))
    return docs
