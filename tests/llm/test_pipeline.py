"""The stages of the corpus pipeline, one by one, on documents made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Further columns are named like those that the operators use themselves.
DOCS = "doc_id long, text string, block string, cuts int, cut_id long, n_chars long"
RNG = random.Random(9)
WORDS = ["".join(RNG.choices("abcdefghik", k=RNG.randint(2, 8))) for _ in range(500)]


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


@pytest.fixture()
def tables(spark, scratch):
    """Writes the tables that the stages read."""

    def write(labels=(), items=()):
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "b", 7, 8, len(text or "")) for i, text in rows], DOCS)


def kept(stage, spark, rows, sf_dir):
    docs = documents(spark, rows)
    result = stage(spark, docs, sf_dir)
    assert result.columns == docs.columns
    assert result.where("block = 'b' and cuts = 7 and cut_id = 8").count() == result.count()
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=repr)


def test_without_labels_quality_keeps_everything(spark, tables):
    rows = [(1, prose(1)), (2, None), (None, "$$$")]
    assert kept(corpus_pipeline.drop_low_quality, spark, rows, tables()) == sorted(rows, key=repr)


def test_quality_judges_texts_that_share_an_id_one_by_one(spark, tables):
    def junk(n):
        return "!! $$ ".join(prose(n, 60).upper().split())

    rows = [(i, junk(i) if i % 3 == 0 else prose(i)) for i in range(300)]
    odd = [(1000, prose(1000)), (1000, junk(1001)), (None, prose(1002)), (None, junk(1003))]
    result = kept(corpus_pipeline.drop_low_quality, spark, rows + odd, tables([(i, int(i % 3 > 0), 0) for i in range(300)]))
    assert [row for row in result if row in odd] == sorted([odd[0], odd[2]], key=repr)
    assert len(result) == 202


def test_near_duplicates_keep_one_text_of_each_group(spark, tables):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (None, prose(3)), (None, prose(3)), (4, prose(4))]
    result = kept(corpus_pipeline.drop_near_duplicates, spark, rows, tables())
    assert sorted(text for _, text in result) == sorted(prose(n) for n in range(1, 5))


def test_repeated_text_is_cut(spark, tables):
    shared = prose(7, 40)
    result = kept(corpus_pipeline.cut_repeated_text, spark, [(1, shared), (2, "new " + shared + " end"), (3, "short")], tables())
    assert result == [(1, shared), (2, "new  end"), (3, "short")]


def test_only_matches_of_many_words_count_as_contamination(spark, tables):
    item = prose(20, 30)
    rows = [(1, f"{prose(21)} {item}"), (2, "all about photosynthesis here"), (1, prose(22)), (3, None)]
    result = kept(corpus_pipeline.drop_contaminated, spark, rows, tables(items=[(1, item), (2, "Photosynthesis?")]))
    assert result == sorted(rows[1:], key=repr)


def test_packing_returns_the_ids(spark, tables):
    packed = corpus_pipeline.pack(spark, documents(spark, [(1, "a b"), (2, None)]), tables())
    assert {(r.doc_id, r.length) for r in packed.select("doc_id", F.col("length").cast("int")).collect()} == {(1, 3), (2, 1)}


def test_all_stages_run_in_order(spark, tables):
    sf_dir = tables([(i, 1, 0) for i in range(3)])
    documents(spark, [(1, prose(1)), (2, prose(1)), (3, prose(3))]).write.parquet(f"{sf_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, sf_dir).count() == 2
