"""Tests for the compression-based toxicity classifier on held-out documents."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from relaylens.llm import jobs
from relaylens.llm.toxicity import fit_toxicity
from tests.llm.corpora import documents, make_df, random_words

# Synthetic insults, including one in a script written without spaces between words.
INSULTS = ["grobnak", "snurfle", "blortish", "кряздун", "魑"]


def random_text(rng, n_words, n_insults=0):
    words = random_words(rng, n_words, 300) + rng.choices(INSULTS, k=n_insults)
    rng.shuffle(words)
    return " ".join(words).replace(" 魑 ", "山魑川")


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, random_text(rng, rng.randrange(20, 200), 3 * (doc_id % 5 == 0)))
        for doc_id in range(1500)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1500)]
    rows += [rows[0], (2000, None), (2001, ""), (None, "no id")]
    labels += [(0, 0), (1, None), (None, 1), (2000, 0), (2001, 0), (9999, 1)]
    return documents(spark, rows), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_recall_precision_and_calibration_on_held_out_documents(spark, large_dir):
    scores = jobs.toxicity_scores(spark, large_dir).filter("held_out")
    rows = scores.join(jobs.read_table(spark, large_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic * row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows) > 0
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert sum(row.score - row.toxic for row in rows) == pytest.approx(
        0, abs=0.02 * len(rows)
    )


def test_scores_unseen_texts_case_insensitively_without_truncation(spark, model):
    rng = random.Random(5)
    rows = [(i % 2, random_text(rng, 100, 3 * (i % 2))) for i in range(200)]
    text_with_toxic_suffix = random_text(rng, 200_000) + " GROBNAK, “Snurfle” blortish!"
    rows += [
        (1, text_with_toxic_suffix),
        (0, random_text(rng, 200_000)),
        (0, None),
        (0, ""),
        (0, "?"),
    ]
    scored = model.score(documents(spark, rows)).collect()
    assert all(row.predicted == row.doc_id for row in scored)
    assert max(row.peak_word or 0 for row in scored) == 200_000


def test_model_is_independent_of_partitioning(training, model):
    assert fit_toxicity(*(df.repartition(5) for df in training)) == model


def test_drop_toxic_preserves_columns_with_conflicting_names(spark, model):
    docs = documents(
        spark, [(1, "w1 w2"), (2, "grobnak snurfle blortish"), (None, None)]
    )
    docs = docs.withColumns(dict.fromkeys(["score", "predicted", "row"], lit("own")))
    assert set(model.drop_toxic(docs).collect()) == set(
        docs.filter("NOT doc_id <=> 2").collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels):
    docs = documents(spark, [(1, "one"), (2, "grobnak")])
    model = fit_toxicity(docs, make_labels_df(spark, labels))
    assert [
        row.predicted
        for row in model.score(docs).select("score", "predicted").distinct().collect()
    ] == [0]
    assert model.score(documents(spark, [])).count() == 0
