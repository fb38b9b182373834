"""Test the hidden Markov language model against path enumeration and unigram counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from skyledger.llm import scoring
from skyledger.llm.hidden_markov import Hmm
from skyledger.llm.scoring import fit_text_model
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)

SEQUENCES = [[2], [0, 1, 3, 3, 1], [1, 0], [3, 2, 0, 0, 1]]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def compute_unigram_stats(train_counts, text):
    """Return the text's token count, in-vocabulary token count and unigram baseline score."""
    total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    counts = [train_counts[token] for token in tokenize(text)]
    return (
        len(counts),
        sum(map(bool, counts)),
        sum(math.log10((n + 0.5) / total) for n in counts),
    )


def enumerate_path_probabilities(hmm, symbols):
    for path in product(range(len(hmm.start)), repeat=len(symbols)):
        transition_prob = math.prod(
            hmm.transitions[transition] for transition in pairwise(path)
        )
        yield path, hmm.start[path[0]] * transition_prob * hmm.emissions[
            symbols, path
        ].prod()


@pytest.fixture
def hmm():
    rng = np.random.default_rng(13)
    return Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def test_likelihoods_and_expected_counts_match_path_enumeration(hmm):
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        likelihoods.append(
            sum(prob for _, prob in enumerate_path_probabilities(hmm, symbols))
        )
        for path, prob in enumerate_path_probabilities(hmm, symbols):
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (rows, path + path), prob / likelihoods[-1])
    flattened = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))
    np.testing.assert_allclose(hmm.log10_likelihoods(*flattened), np.log10(likelihoods))
    np.testing.assert_allclose(hmm.expected_counts(*flattened), counts, rtol=1e-5)


def test_counts_are_exact_with_few_common_words_and_single_state_matches_baseline(
    spark,
):
    rng = random.Random(14)
    train_texts = [*EDGE_CASE_TEXTS * 2, *(generate_text(rng, 60) for _ in range(60))]
    eval_texts = [
        *EDGE_CASE_TEXTS,
        train_texts[-1].upper(),
        generate_text(rng, 30, "bb"),
        generate_text(rng, 50_000),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(train_texts)))
    model = fit_text_model(docs, states=1, passes=1, max_symbols=5, common_words=20)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    assert model.train_tokens == counts.total()
    assert 0 < len(model.common.words) <= 20 < len(counts) == model.vocabulary.count()

    rows = [*sorted([*enumerate(eval_texts), (8, eval_texts[8])]), (None, "ka ka")]
    result = collect_sorted_rows(
        model.score(with_conflicting_columns(make_documents_df(spark, rows), "score"))
    )
    for row, (doc_id, text) in zip(result, rows, strict=True):
        stats = compute_unigram_stats(counts, text)
        assert row == pytest.approx((doc_id, *stats, stats[-1]))


def test_hidden_states_outperform_unigram_baseline(spark):
    rng = random.Random(15)
    texts = [
        generate_text(rng, 200, language) for _ in range(60) for language in SYLLABLES
    ]
    model = fit_text_model(
        make_documents_df(spark, enumerate(texts[6:])), states=6, segment_tokens=64
    )
    interleaved_text = " ".join(
        word for pair in zip(texts[0].split(), texts[2].split()) for word in pair
    )
    rows = collect_sorted_rows(
        model.score(
            make_documents_df(
                spark, enumerate([*texts[:6], interleaved_text, "ka ло ne"])
            )
        )
    )
    *held_out_gains, interleaved_gain, _ = [
        (score - base_score) / n_tokens for _, n_tokens, _, base_score, score in rows
    ]
    assert min(held_out_gains) > 0.1 and interleaved_gain < 0

    common_words = model.common.words.to_pylist()
    symbols = [common_words.index(word.encode()) for word in ("ka", "ло", "ne", "")]
    expected_likelihood = sum(
        prob for _, prob in enumerate_path_probabilities(model.hmm, symbols)
    )
    assert rows[-1][-1] == pytest.approx(math.log10(expected_likelihood))


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = fit_text_model(make_documents_df(spark, []), passes=1)
    assert collect_sorted_rows(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        pytest.approx((1, 3, 0, 0, 0))
    ]


def test_scores_texts_dominated_by_rare_or_unseen_words(spark):
    train_texts = ["ka ka ka ka to", "ka ka ka"]
    text = "to mi ka to"
    model = fit_text_model(
        make_documents_df(spark, enumerate(train_texts)), 1, 1, common_words=1
    )
    counts = Counter(
        token for train_text in train_texts for token in tokenize(train_text)
    )
    scored_df = model.score(make_documents_df(spark, enumerate([text] * 3000)))
    stats = collect_sorted_rows(scored_df, "n_tokens", "n_known", "base_score")
    assert stats == [pytest.approx(compute_unigram_stats(counts, text))] * 3000


def test_words_outside_common_vocabulary_have_their_own_emissions(spark):
    # Build two synthetic languages with uniform word frequencies, and a text that mixes them.
    rng = random.Random(16)
    vocab_a, vocab_b = ([f"{stem}{n}" for n in range(30)] for stem in ("ka", "lo"))
    train_texts = [" ".join(rng.sample(vocab, 30)) for vocab in (vocab_a, vocab_b) * 40]
    mixed_words = [vocab_b[n] if n % 3 == 0 else word for n, word in enumerate(vocab_a)]
    eval_df = make_documents_df(
        spark, enumerate([" ".join(vocab_a), " ".join(mixed_words), "ka1 once unseen"])
    )
    train_df = make_documents_df(spark, enumerate([*train_texts, "ka1 once"]))

    limited_model = fit_text_model(
        train_df.repartition(5), states=4, max_symbols=1, common_words=1
    )
    rows = collect_sorted_rows(limited_model.score(eval_df))
    clean_gain, mixed_gain, _ = [
        (score - base_score) / n_tokens for _, n_tokens, _, base_score, score in rows
    ]
    assert clean_gain > 0.1 and mixed_gain < 0

    full_model = fit_text_model(train_df.coalesce(1), states=4)
    assert (len(limited_model.common.words), len(full_model.common.words)) == (1, 61)
    assert rows == [
        pytest.approx(row, rel=1e-5)
        for row in collect_sorted_rows(full_model.score(eval_df))
    ]


def test_merges_small_partitions_and_block_size_does_not_affect_scores(
    spark, monkeypatch
):
    block_counts = []
    original_baum_welch = scoring.baum_welch
    parallelism = spark.sparkContext.defaultParallelism

    def spy_baum_welch(sequences, *args):
        block_counts.append(sequences.select("block").distinct().count())
        return original_baum_welch(sequences, *args)

    monkeypatch.setattr(scoring, "baum_welch", spy_baum_welch)
    monkeypatch.setattr(scoring, "BYTES_AT_ONCE", 1)
    rng = random.Random(17)
    docs = make_documents_df(
        spark, enumerate(generate_text(rng, 30) for _ in range(12 * parallelism))
    )
    docs = docs.repartition(4 * parallelism, "doc_id")
    merged_scores = collect_sorted_rows(
        fit_text_model(docs, states=4, passes=1).score(docs)
    )
    assert block_counts == [parallelism]

    monkeypatch.setattr(scoring, "TRAINING_BLOCK_BYTES", 600)
    split_scores = collect_sorted_rows(
        fit_text_model(docs, states=4, passes=1).score(docs)
    )
    assert block_counts[1] > 2 * parallelism
    assert split_scores == [pytest.approx(row, rel=1e-6) for row in merged_scores]
