"""Test repeated passage removal against a naive reference that tracks every substring seen."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from skyledger.llm import repeats
from skyledger.llm.repeats import PIECE_BYTES, drop_recent_duplicates, remove_repeats
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
)


def naive_remove_repeats(rows, length):
    """Return the removed spans and remaining bytes of each document, keyed by doc_id."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def index_by_doc_id(rows):
    return {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in rows
    }


def test_removes_all_repeat_types_at_default_length(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 80, "cc")
    long_text = generate_text(rng, 50_000)
    at_threshold = generate_text(rng, 40)[:100]
    below_threshold = generate_text(rng, 40)[:99]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{substring}{delimiter}"
            for delimiter in "<>"
            for substring in (at_threshold, below_threshold)
        ),
        *(
            passage,
            passage,
            generate_text(rng, 30) + passage[7:] + generate_text(rng, 30),
        ),
        *("z" * 100, "y" * 101, "ab" * 5000, generate_text(rng, 25) * 3),
        *(long_text + long_text[:150], long_text[PIECE_BYTES - 70 : PIECE_BYTES + 70]),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    text_to_split = generate_text(rng, 60)
    rows += [
        (100, text_to_split[:70]),
        (101, text_to_split[70:140]),
        (102, text_to_split[:140]),
    ]
    result = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows), "kept_bytes")
    ).collect()
    assert len(result) == len(rows)
    assert index_by_doc_id(result) == naive_remove_repeats(rows, 100)
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("length", [1, 20])
def test_splits_skewed_buckets_without_missing_repeats(spark, length):
    rng = random.Random(2)
    line = generate_text(rng, 6)
    texts = [
        f"{generate_text(rng, 5)} {line} {generate_text(rng, 5)}" for _ in range(100)
    ] + [line] * 60
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result = remove_repeats(make_documents_df(spark, rows), length, bucket_runs=40)
    assert index_by_doc_id(result.collect()) == naive_remove_repeats(rows, length)


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    rows = [
        (None, "abcd"),
        (1, "abcd"),
        (1, "abcd"),
        (2, "wxyz1"),
        (2, "wxyz2"),
        (None, None),
    ]
    result = collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows), 4), "doc_id", "kept_bytes"
    )
    assert result[:2] == [(1, b"abcd")] * 2 and result[4:] == [(None, b"")] * 2
    assert sorted(len(text) for _, text in result[2:4]) == [1, 5]


def test_deduplicates_chunks_within_task():
    chunks = pa.record_batch(
        {"id": [1, 1, 1, 1], "variant": [5, 5, 6, 5], "start": [0, 9, 0, 0]}
    )
    deduplicated = pa.Table.from_batches(
        drop_recent_duplicates([chunks[:0], chunks[:1], chunks, chunks])
    )
    assert deduplicated.to_pylist() == chunks[:3].to_pylist()


def test_heavily_duplicated_row_is_treated_as_one_document(spark):
    rng = random.Random(3)
    shared_text = generate_text(rng, 60)
    rows = [
        (1, shared_text[:150]),
        (2, shared_text),
        (3, generate_text(rng, 30) + shared_text[100:]),
    ]
    result = remove_repeats(make_documents_df(spark, rows + [rows[1]] * 5000)).collect()
    expected = naive_remove_repeats(rows, 100)
    assert len(result) == 5003
    assert all(
        index_by_doc_id([row]) == {row.doc_id: expected[row.doc_id]} for row in result
    )


def test_limits_arrow_batch_size_for_long_texts(spark, monkeypatch):
    original_find_runs = repeats._find_runs
    oversized_batches = spark.sparkContext.accumulator(0)

    def spy_find_runs(batches, **kwargs):
        for batch in batches:
            oversized_batches.add(int(batch.nbytes > 3 * 2**20))
            yield from original_find_runs([batch], **kwargs)

    monkeypatch.setattr(repeats, "_find_runs", spy_find_runs)
    rng = random.Random(4)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = [rng.randbytes(25_000).hex() for _ in range(100)]
    original_value = spark.conf.get(conf_key)
    result = remove_repeats(
        make_documents_df(spark, enumerate([*texts, texts[0]])).coalesce(1)
    )
    assert collect_sorted_rows(result, "doc_id", "kept_bytes") == [
        *enumerate([*map(str.encode, texts), b""])
    ]
    assert oversized_batches.value == 0
    assert spark.conf.get(conf_key) == original_value


def test_slices_inside_multibyte_characters_without_python_udf(spark, capsys):
    rows = [(1, "äxyä"), (2, "Ĥxyö Ĥxyü"), (3, None)]
    result = remove_repeats(make_documents_df(spark, rows), 4)
    assert index_by_doc_id(result.collect()) == naive_remove_repeats(rows, 4)
    result.explain()
    assert "Python" not in capsys.readouterr().out
