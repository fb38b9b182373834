"""Tests for language identification: code lengths against reference PPM, and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language
from skyledger.llm.language import fit_language_model, letters_of
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)

MODEL_ORDER = 3


def reference_code_length(training, text):
    context_counts = defaultdict(Counter)
    for data in map(letters_of, map(str.encode, training)):
        for end, byte in enumerate(data):
            for start in range(max(end - MODEL_ORDER, 0), end + 1):
                context_counts[data[start:end]][byte] += 1

    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(len(context) + 1):
            if counts := context_counts.get(context[start:]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    data = letters_of(text.encode())
    return -sum(
        math.log2(probability(data[max(n - MODEL_ORDER, 0) : n], data[n]))
        for n in range(len(data))
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(3)
    return {
        lang: [generate_text(rng, 30, lang) for _ in range(20)] for lang in SYLLABLES
    }


@pytest.fixture(scope="module")
def model(spark, training):
    rows = [(1, text, lang) for lang, texts in training.items() for text in texts]
    rows += [
        *rows[:1] * 50,
        (2, "unlabelled", None),
        (3, None, "dd"),
        (None, "123", "ee"),
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows, "lang string")),
        MODEL_ORDER,
    )


@pytest.mark.parametrize("bytes_at_once", [7, 2**20])
def test_code_lengths_match_reference(model, training, monkeypatch, bytes_at_once):
    monkeypatch.setattr(language, "BYTES_AT_ONCE", bytes_at_once)
    texts = [
        "",
        "k",
        "!",
        "KATO, schÜ!",
        "never seen: ξ",
        training["cc"][0] + training["aa"][1],
    ]
    expected = [
        [reference_code_length(corpus, text) for corpus in training.values()]
        for text in texts
    ]
    assert model.languages == list(training)
    bits = model.code_lengths(pa.array(texts).cast(pa.binary()))
    np.testing.assert_allclose(bits[:, :-1], expected)


@pytest.mark.parametrize("history", [b"", b"k", b"kat", b"xka", b"xyz"])
def test_next_byte_probabilities_sum_to_one(model, history):
    nodes = int.from_bytes(b"\1" + history + b"\0") + np.arange(256)
    assert np.exp2(-model.trees[0].code_lengths(nodes)).sum() == pytest.approx(1)


def test_classifies_held_out_documents_by_full_text(spark, model):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, 8, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    rows.append(
        (
            None,
            generate_text(rng, 2000, "aa") + generate_text(rng, 1000, "bb") * 400,
            "bb",
        )
    )
    result = model.predict(
        with_conflicting_columns(
            make_documents_df(spark, rows, "lang string"), "lang_pred"
        )
    ).collect()
    assert len(result) == len(rows)
    assert all(
        row.lang_pred == row.lang and 0.99 < row.lang_score <= 1 for row in result
    )
    assert_conflicting_columns_preserved(result)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = make_documents_df(spark, enumerate([None, "", " \n", "12 ?! ½ …", "kato"]))
    assert (
        collect_sorted_rows(model.predict(docs), "lang_pred", "lang_score")[1:]
        == [("und", 0)] * 4
    )
    assert collect_sorted_rows(model.keep_identified(docs)) == [(4, "kato")]


def test_unknown_language_scores_low_and_is_filtered_out(spark, model):
    docs = make_documents_df(
        spark, enumerate(["kato mira", "αβγ δεζ ηθι", "xq zvj wfd qqy"])
    )
    rows = collect_sorted_rows(model.predict(docs), "doc_id", "lang_pred", "lang_score")
    assert [round(score, 3) for *_, score in rows] == [1, 0, 0]
    assert {lang for _, lang, _ in rows} <= set(SYLLABLES)
    assert collect_sorted_rows(model.keep_identified(docs), "doc_id") == [(0,)]


def test_tie_resolves_to_first_language_even_in_pruned_model(spark):
    docs = make_documents_df(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")], "lang string"
    )
    predictions_df = fit_language_model(docs, max_nodes=30).predict(docs)
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "lang_score")
        == [("xx", pytest.approx(0.5))] * 2
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = make_documents_df(spark, [(1, "kato", None), (2, "7", None)], "lang string")
    model = fit_language_model(docs)
    assert collect_sorted_rows(model.predict(docs), "lang_pred") == [("und",)] * 2
    assert collect_sorted_rows(model.keep_identified(docs), "doc_id") == [(1,)]


@pytest.mark.parametrize("max_nodes", [1, 300])
def test_pruning_keeps_low_resource_language(spark, max_nodes):
    rng = random.Random(5)
    rows = [(n, generate_text(rng, 500, "aa"), "aa") for n in range(30)] + [
        (30, "αβγ δεζ ηθι", "gg")
    ]
    docs = make_documents_df(spark, rows, "lang string")
    model = fit_language_model(docs, max_nodes=max_nodes)
    assert model.languages == ["aa", "gg"]
    assert model.predict(docs).filter("lang_pred != lang OR lang_score < 0.5").isEmpty()


def test_language_with_millions_of_contexts_does_not_evict_other_contexts(spark):
    # This synthetic string of random letters contains over two million distinct contexts.
    noise = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=2_000_000))
    docs = make_documents_df(
        spark, [(1, noise, "aa"), (2, "zwxya ywxyb", "gg")], "lang string"
    )
    text = pa.array([b"zwxya"])
    bilingual_model = fit_language_model(docs)
    monolingual_model = fit_language_model(docs.filter("lang = 'gg'"))
    assert bilingual_model.code_lengths(text)[0, 1] == pytest.approx(
        monolingual_model.code_lengths(text)[0, 0]
    )
