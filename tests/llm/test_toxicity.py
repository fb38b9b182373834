"""Test severity grading on held-out texts. The "insults" are made-up nonsense words."""

import random

import numpy as np
import pytest

from skyledger.llm.toxicity import _maximise_likelihood, fit_severity_model
from tests.comparison import collect_sorted_rows
from tests.inputs import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    words,
)

INSULTS_BY_GRADE = {0: [], 1: ["blargh"], 2: ["SNÖRF!"], 5: ["grawx", "snörf"]}


def generate_graded_texts(count, seed):
    rng = random.Random(seed)
    for doc_id, grade in enumerate(
        rng.choices(list(INSULTS_BY_GRADE), [6, 2, 1, 1], k=count)
    ):
        tokens = words(rng, rng.choice([5, 40, 300])) + INSULTS_BY_GRADE[grade]
        yield doc_id, " ".join(rng.sample(tokens, len(tokens))), grade


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_graded_texts(1500, seed=5))
    labels = [(doc_id, grade) for doc_id, _, grade in rows] * 2 + [
        (None, 9),
        (3, None),
        (-1, 9),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows]), "grade"
    )
    return fit_severity_model(docs, make_labels_df(spark, labels), rows_per_grade=400)


def test_predicts_held_out_grades_with_monotonic_severity(spark, model):
    docs = make_documents_df(spark, generate_graded_texts(400, seed=6), "truth int")
    predictions = model.predict(docs).toPandas()
    probabilities = np.stack(predictions.grade_probabilities)
    assert (
        model.grades == list(INSULTS_BY_GRADE) and (np.diff(model.thresholds) > 0).all()
    )
    assert (predictions.grade == predictions.truth).mean() >= 0.98
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == pytest.approx(1)
    assert list(predictions.severity) == pytest.approx(probabilities @ model.grades)
    assert predictions.groupby("truth").severity.mean().is_monotonic_increasing


def test_edge_case_texts_are_non_toxic_and_insult_at_end_of_long_text_is_detected(
    spark, model
):
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
        (1, "kato mira " * 100_000 + "blargh"),
    ]
    result = model.predict(
        with_conflicting_columns(make_documents_df(spark, rows), "severity")
    ).collect()
    assert sorted(row.grade for row in result) == [0] * (len(rows) - 1) + [1]
    assert_conflicting_columns_preserved(result)


def test_detects_unseen_insult_variants_but_not_harmless_words_with_shared_prefix(
    spark,
):
    rng = random.Random(8)
    stems = [("zorb", 1), ("grunkel", 1), ("grunkal", 0), ("zorv", 0)]

    def generate_suffixed_rows(alphabet):
        for doc_id, (stem, grade) in enumerate(stems * 60):
            variant = stem + "".join(rng.choices(alphabet, k=5))
            yield doc_id, " ".join([*words(rng, 30), variant]), grade

    train_df, test_df = (
        make_documents_df(spark, generate_suffixed_rows(alphabet), "truth int")
        for alphabet in ("abc", "xyz")
    )
    model = fit_severity_model(train_df, train_df.withColumnRenamed("truth", "grade"))
    assert model.predict(test_df).where("grade != truth").isEmpty()


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(7)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-0.5, 1.0, 1.8])
    features = rng.random((20_000, 3)) < 0.4
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    coo_entries = *np.nonzero(features), np.ones(features.sum())
    fitted = _maximise_likelihood(coo_entries, 3, ranks, np.ones(len(ranks)), 0.5)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


@pytest.mark.parametrize(
    ("labels", "severity", "grade"),
    [([], 0, 0), ([(1, 3)], 3, 3), ([(1, 0), (1, 1)], 0.5, 0)],
)
def test_handles_empty_single_and_tied_labels(spark, labels, severity, grade):
    docs = make_documents_df(spark, [(1, None)])
    predictions_df = fit_severity_model(docs, make_labels_df(spark, labels)).predict(
        docs
    )
    assert collect_sorted_rows(predictions_df, "severity", "grade") == [
        (severity, grade)
    ]


def test_detects_rare_insult_among_thousands_of_stronger_features(spark):
    long_toxic_text = " ".join(f"{n:04x}" for n in range(2200))
    labelled_texts = (
        [(long_toxic_text, 1)] * 120
        + [("blargh", 1)] * 20
        + [("kato", 0), ("mira", 0), ("", 0)] * 100
    )
    rows = [
        (n, f"{text} n{n}", grade) for n, (text, grade) in enumerate(labelled_texts)
    ]
    docs = make_documents_df(spark, rows, "grade int")
    predictions_df = fit_severity_model(docs, docs).predict(
        make_documents_df(spark, [(1, "blargh"), (2, "sune")])
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "grade") == [(1, 1), (2, 0)]
