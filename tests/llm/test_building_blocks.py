"""Tests for the helpers that run inside Spark tasks, checked against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import slice_by_size, sort_with_indices
from skyledger.llm.batches import rebatch_by_group
from skyledger.llm.components import connected_components, find_local_roots
from skyledger.llm.frames import sample_per_class
from skyledger.llm.suffix_array import build_suffix_array
from skyledger.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, split_words
from tests.comparison import collect_sorted_rows
from tests.inputs import make_df

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(
    st.lists(st.integers(0, 2), max_size=200),
    st.integers(1, 120),
    st.sampled_from([1, 2**20]),
)
def test_suffix_array_sorts_and_buckets_by_exact_prefix(symbols, depth, scale):
    index = build_suffix_array(np.array(symbols, np.int64) * scale, depth)
    prefixes = [symbols[start : start + depth] for start in range(len(symbols))]
    assert [prefixes[start] for start in index.order] == sorted(prefixes)
    assert list(index.pointers) == [
        sorted(prefixes).index(prefix) + 1 for prefix in prefixes
    ]


@pytest.mark.parametrize(
    ("table", "word"),
    [
        (WHITESPACE_TABLE, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TABLE, rb"[0-9a-z\x80-\xFF]+"),
    ],
    ids=["white space", "punctuation"],
)
@no_deadline
@given(st.lists(st.none() | st.text("aaaaB_ \n\x00\x1fÉ", max_size=40), max_size=6))
def test_split_words_matches_regex_and_hashes_consistently(table, word, texts):
    expected = [re.findall(word, (text or "").encode().lower()) for text in texts]
    words = split_words(pa.array(["before the slice", *texts], pa.string())[1:], table)
    strings = words.strings().to_pylist()
    hashes = words.hashes()
    assert strings == [token for tokens in expected for token in tokens]
    assert list(words.per_text) == list(map(len, expected))
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@pytest.mark.parametrize("greatest", [5, 2**62])
def test_sort_is_stable_for_small_and_large_keys(greatest):
    keys, indices = sort_with_indices(np.array([greatest, 0, greatest, 1]))
    assert (list(keys), list(indices)) == ([0, 1, greatest, greatest], [1, 3, 0, 2])


def test_oversized_item_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 2, 9, 0, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_rebatch_keeps_each_group_in_one_batch():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2, 3], [3], [3, 4, 5])]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", 2)
    ]
    assert rebatched == [[1, 2], [3, 3, 3], [4], [5]]


def test_finds_local_roots_of_shuffled_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert list(find_local_roots(501, chain[1:], chain[:-1])) == [0, *[1] * 499, 500]


def test_finds_connected_components_spanning_multiple_tasks(spark):
    chain = random.Random(1).sample(range(400), 400)
    star = range(1000, 1300)
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], leaf) for leaf in star],
        (-1, -1),
        (None, 7),
    ]
    roots_df = connected_components(
        make_df(spark, edges * 2, "a long, b long"), links_at_once=100
    )
    assert collect_sorted_rows(roots_df) == [
        (-1, -1),
        *[(n, 0) for n in range(400)],
        *[(n, 1000) for n in star],
    ]


def test_sample_is_bounded_and_not_skewed_by_duplicates(spark):
    rows = (
        [("big", n) for n in range(5000)]
        + [("big", 0)] * 5000
        + [("small", 1), (None, 2)]
    )
    sample_df = sample_per_class(
        make_df(spark, rows, "label string, key long"), "label", "key", 200
    )
    class_sizes = dict(collect_sorted_rows(sample_df.groupBy("label").count()))
    assert class_sizes == {"big": pytest.approx(200, abs=50), "small": 1}
