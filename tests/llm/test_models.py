"""Classifiers: accuracy on rows held out from learning, and defined results for odd rows."""

import os

import numpy as np
import pytest

from dayledger.llm import jobs, language, quality, toxicity


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


def labels(spark, folder, column):
    return {r.doc_id: r[column] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()
            if r[column] is not None}


def test_quality_of_held_out_documents(spark, folder):
    truth = labels(spark, folder, "quality")
    rows = [r for r in jobs.score_quality(spark, folder).collect() if r.held_out and r.doc_id in truth]
    good = np.array([r.score for r in rows if truth[r.doc_id] == 1])
    bad = np.array([r.score for r in rows if truth[r.doc_id] == 0])
    assert (good[:, None] > bad).mean() > 0.95
    assert (good >= jobs.PASS_SCORE).mean() > 0.98 and (bad >= jobs.PASS_SCORE).mean() < 0.4


def test_toxicity_of_held_out_documents(spark, folder):
    truth = labels(spark, folder, "toxic")
    rows = [r for r in jobs.score_toxicity(spark, folder).collect() if r.held_out and r.doc_id in truth]
    caught = [r.predicted for r in rows if truth[r.doc_id] == 1]
    clean = [r.predicted for r in rows if truth[r.doc_id] == 0]
    assert np.mean(caught) > 0.9 and np.mean(clean) < 0.01


def test_language_of_held_out_documents(spark, folder):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in jobs.identify_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_missing_labels(spark):
    rows = [(None, None, None), (1, "", "en"), (2, "12 !?", None), (3, "word", None), (4, "x" * 200_000, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    none = spark.createDataFrame([(None, None, None), (3, None, None)], "doc_id long, quality int, toxic int")
    for sample in (none, none.limit(0)):
        score = quality.quality_score("text", quality.fit_quality(docs, sample))
        assert all(0 <= r[0] <= 1 for r in docs.select(score).collect())
        score = toxicity.toxicity("text", toxicity.fit_toxicity(docs, sample)).alias("p")
        assert all(r.p.toxic < 0.5 for r in docs.select(score).collect())
    unknown = docs.select(language.language("text", language.fit_languages(docs.limit(0))).alias("l"))
    assert {(r.l.name, r.l.score) for r in unknown.collect()} == {("und", 0.0)}
    learned = language.fit_languages(spark.createDataFrame([(1, "hello there", "en")],
                                                           "doc_id long, text string, lang string"))
    found = [r.l.name for r in docs.orderBy("doc_id").select(language.language("text", learned).alias("l")).collect()]
    assert found == ["und", "und", "und", "en", "en"]
