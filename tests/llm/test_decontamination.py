"""Tests for benchmark matching, checked against a brute-force search over all word offsets."""

import random
import re

import pytest
from pyspark.sql.functions import col

from skyledger.llm.decontamination import (
    count_covered_words,
    decontaminate,
    with_benchmark_matches,
)
from tests.comparison import collect_sorted_rows
from tests.inputs import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def maximal_matches(text, item, window):
    text, item, spans = tokenize(text), tokenize(item), set()
    for start in range(len(text)):
        for item_start in range(len(item)):
            is_equal = [a == b for a, b in zip(text[start:], item[item_start:])]
            if (length := [*is_equal, False].index(False)) >= min(window, len(item)):
                spans.add((start, start + length))
    nested_spans = {
        (a, b)
        for a, b in spans
        for c, d in spans
        if c <= a and b <= d and b - a < d - c
    }
    return [(start, end - start) for start, end in spans - nested_spans]


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_matches_agree_with_brute_force_on_repetitive_text(spark, block_bytes):
    rng = random.Random(11)

    def random_text(count):
        return " ".join(rng.choices(["a", "A,", "b", "é_b"], k=count))

    items = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 9, *map(random_text, [2, 4, 5, 6, 12, 30])]
        ),
        (None, "x"),
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "a " * 30, *(random_text(n) for n in range(40))])
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + rows[-2:] + [(None, rows[-1][1])]), "matches"
    )
    matches_df = with_benchmark_matches(
        docs, make_benchmark_df(spark, items * 2), 5, block_bytes
    )
    result = matches_df.withColumn(
        "covered", count_covered_words(col("matches"))
    ).collect()

    assert len(result) == len(rows) + 3
    assert_conflicting_columns_preserved(result)
    item_texts = {str(item_id): text for item_id, text in items}
    for row in result:
        expected = sorted(
            (*span, item_id)
            for item_id, item in item_texts.items()
            for span in maximal_matches(row.text, item, 5)
        )
        assert (
            sorted((*match[:2], str(match.item_id)) for match in row.matches)
            == expected
        )
        assert row.n_words == len(tokenize(row.text))
        assert row.covered == len(
            {start + n for start, size, _ in expected for n in range(size)}
        )
        for start, size, item_id, item_start in row.matches:
            item_tokens = tokenize(item_texts[str(item_id)])[item_start:]
            assert tokenize(row.text)[start : start + size] == item_tokens[:size]


def test_removes_only_documents_matching_a_full_window(spark_without_broadcasts):
    spark = spark_without_broadcasts
    item = [f"q{n}" for n in range(14)]
    leaked_text = " ".join(item[2:12]).upper()
    long_text = generate_text(random.Random(12), 1000) * 500
    texts = [
        " ".join(item[:9]),
        " ".join(item[9:]),
        f"{long_text} {leaked_text}",
        long_text,
        None,
        "",
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(texts), (None, leaked_text), (0, leaked_text)]
        ),
        "n_words",
    )
    clean_df = decontaminate(docs, make_benchmark_df(spark, [(7, " ".join(item))]))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(0,), (1,), (3,), (4,), (5,)]


def test_empty_benchmark_removes_nothing(spark):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert collect_sorted_rows(
        decontaminate(docs, make_benchmark_df(spark, []))
    ) == collect_sorted_rows(docs)
