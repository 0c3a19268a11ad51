"""Stages of the corpus pipeline on small tables made up for the tests."""

import pytest

import corpus_pipeline
from tests.llm.test_dedup import prose

COLUMNS = "doc_id long, text string, n_chars long, quality string, id string, key string, row string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "q", "i", "k", "r") for i, t in rows], COLUMNS)


def article(seed):
    return "\n".join(prose(100 * seed + k, 40) for k in range(5))


def test_near_copies_leave_other_texts_of_the_same_id(spark):
    first, second = article(1), article(2)
    rows = [(5, first), (5, second), (5, second), (3, first.upper()), (8, second + " More"), (None, article(3)), (9, None), (7, "")]
    kept = corpus_pipeline.near_dedup(spark, documents(spark, rows), "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, first.upper()), (5, second), (None, article(3)), (7, "")], key=str)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_clean_rows_and_all_columns(spark, name, stage):
    rows = [(k, article(k)) for k in range(1, 6)]
    odd = [(None, None), (6, ""), (7, " \n")]
    docs = documents(spark, rows + odd)
    kept = stage(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert {(r.doc_id, r.text, r.n_chars, r.quality, r.row) for r in kept.collect()} >= {(i, t, len(t), "q", "r") for i, t in rows}
    assert stage(spark, docs.limit(0), "").count() == 0
