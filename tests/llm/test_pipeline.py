"""The stages of the corpus pipeline over small made-up tables with repeated rows, missing ids and clashing columns."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, `group` int, row string, keep_id string"


@pytest.fixture
def stored(spark, tmp_path):
    def store(rows, name="documents"):
        path = os.path.join(tmp_path, f"{name}.parquet")
        spark.createDataFrame([(i, t, "en", 1, "x", "clash") for i, t in rows], COLUMNS).repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return store


WORDS = [" ".join(f"{chr(97 + k)}{n}" for n in range(80)) for k in range(6)]


def left(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def test_one_row_stays_of_each_text(spark, stored):
    docs = stored([(1, WORDS[0]), (1, WORDS[0]), (1, WORDS[1]), (None, WORDS[2]), (None, WORDS[2]), (5, WORDS[3])])
    out = corpus_pipeline.drop_copies(spark, docs, "")
    assert out.columns == docs.columns
    assert left(out) == sorted([(1, WORDS[0]), (1, WORDS[1]), (None, WORDS[2]), (5, WORDS[3])], key=repr)


def test_largest_id_stays_of_copies_and_smallest_of_near_copies(spark, stored):
    near = WORDS[0] + " end"
    docs = stored([(3, WORDS[0]), (9, WORDS[0]), (None, WORDS[0]), (4, near), (4, near), (7, None), (8, ""), (2, WORDS[4])])
    assert left(corpus_pipeline.drop_copies(spark, docs, "")) == sorted([(9, WORDS[0]), (4, near), (8, ""), (2, WORDS[4])], key=repr)
    kept = left(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert kept == sorted([(3, WORDS[0]), (7, None), (2, WORDS[4])], key=repr)


def test_stages_keep_columns_and_take_empty_tables(spark, stored, tmp_path):
    docs = stored([(k, f"{w} is fine") for k, w in enumerate(WORDS)] + [(None, None)])
    spark.createDataFrame([(0, 1)], "doc_id bigint, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0, name
    # one toxic label alone teaches nothing, so nothing is rejected
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 7
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {None, *range(6)}
