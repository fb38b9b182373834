"""Test the corpus queries and pipeline on sample and empty tables."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.frames import checkpoint
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
)
from tests.llm.test_neighbours import check_and_compute_recall
from tests.llm.test_repeats import naive_remove_repeats
from tests.llm.test_scoring import tokenize, compute_unigram_stats
from tests.llm.test_similarity import brute_force_similarity_classes
from tests.llm.test_token_files import WORDS, get_tokenizer_path

SCHEMAS = {
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256:string",
    queries.nearest_embeddings: "query_id rank:int vec_id score:double",
    queries.document_languages: "doc_id held_out:boolean lang_pred:string score:double",
    queries.toxicity_grades: "doc_id toxic:boolean severity:double",
    queries.similar_documents: "doc_id class_id n_links",
    queries.token_export: "doc_id start n_tokens ids_crc32",
    queries.benchmark_overlap: "doc_id n_words n_hit n_items items_sha256:string "
    "contaminated:boolean",
    queries.text_likelihoods: "doc_id held_out:boolean n_tokens n_known train_tokens "
    "base_score:double score:double",
    queries.url_verdicts: "page_id host:string path:string rule:string verdict:string "
    "blocked_alias:string",
    queries.source_mix: "doc_id size source_size target:double taken source:string",
    corpus_pipeline.run: "doc_id start n_tokens ids_crc32",
}


@pytest.fixture(scope="module")
def docs(small_sample_dir):
    table = pq.read_table(f"{small_sample_dir}/documents.parquet")
    return table.to_pandas().set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def answer(spark, small_sample_dir):
    return (
        lambda query: query(spark, small_sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def empty_corpus_dir(tmp_path_factory, small_sample_dir):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(f"{small_sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def assign_folds(docs, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in docs.index]
    )


@pytest.mark.parametrize("query", SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, empty_corpus_dir, query
):
    result = query(spark, empty_corpus_dir)
    assert (
        " ".join(map(":".join, result.dtypes)).replace(":bigint", "") == SCHEMAS[query]
    )
    assert result.collect() == []


def test_repeated_passages(answer, docs):
    expected = []
    for doc_id, (spans, kept_bytes) in naive_remove_repeats(
        docs.text.items(), 100
    ).items():
        n_bytes = len(docs.text[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert list(answer(queries.repeated_passages).itertuples()) == expected


def test_nearest_embeddings(spark, sample_dir):
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    results = queries.nearest_embeddings(spark, sample_dir).toPandas()
    assert set(results.query_id) == set(range(0, len(vectors), 20))
    assert check_and_compute_recall(results, np.stack(vectors.to_numpy()), 20) >= 0.9


def test_document_languages(answer, docs):
    rows = answer(queries.document_languages)
    assert list(rows.held_out) == list(assign_folds(docs, 4) == 2)
    assert (rows.lang_pred == docs.lang)[rows.held_out].mean() >= 0.95


def test_toxicity_grades(answer, docs, small_sample_dir):
    labels = (
        pq.read_table(f"{small_sample_dir}/labels.parquet")
        .to_pandas()
        .set_index("doc_id")
    )
    rows = answer(queries.toxicity_grades)
    assert len(rows) == len(docs) and list(rows.toxic) == list(rows.severity > 0.5)
    assert (rows.toxic[labels.index] == labels.toxic).mean() >= 0.95


def test_similar_documents(answer, docs):
    assert list(
        answer(queries.similar_documents).itertuples()
    ) == brute_force_similarity_classes(docs.text.items())


def test_token_export(answer, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORDS))
    rows = answer(queries.token_export)
    ids_per_doc = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in docs.text
    ]
    assert list(rows.ids_crc32) == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids_per_doc
    ]
    assert list(rows.start + rows.n_tokens) == list(
        np.cumsum(list(map(len, ids_per_doc)))
    )


def test_benchmark_overlap(spark, sample_dir):
    expected = run_sql(queries.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, sample_dir), expected)


def test_text_likelihoods(answer, docs):
    rows = answer(queries.text_likelihoods)
    held_out = assign_folds(docs, 5) == 1
    counts = Counter(token for text in docs.text[~held_out] for token in tokenize(text))
    expected = [compute_unigram_stats(counts, text) for text in docs.text]
    np.testing.assert_allclose(rows[["n_tokens", "n_known", "base_score"]], expected)
    assert list(rows.held_out) == list(held_out) and set(rows.train_tokens) == {
        counts.total()
    }
    assert rows.base_score[held_out].sum() < rows.score[held_out].sum() < 0


def test_source_mix(answer, docs):
    rows = answer(queries.source_mix)
    by_source = rows.groupby("source")
    assert list(rows["size"]) == [len(text.encode().split()) for text in docs.text]
    assert by_source.target.first().sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (rows.taken <= 2 * rows["size"]).all() and (
        rows.target <= 2 * rows.source_size
    ).all()


def test_each_stage_processes_previous_stage_output(spark, small_sample_dir):
    benchmark_text = pq.read_table(f"{small_sample_dir}/benchmark.parquet")["text"][
        0
    ].as_py()
    clean_texts = [
        " ".join(f"word{n} of{text_index}" for n in range(50))
        for text_index in range(10)
    ]
    long_text = "long " * 500_000
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1] + " more",
        f"Before. {benchmark_text}",
        *EDGE_CASE_TEXTS[:4],
        long_text + benchmark_text,
    ]
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    rows += [
        rows[2],
        (None, "word of " * 50, None, None),
        (99, "αβγ δεζ ηθι", None, "web"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows, "lang string, source string"), "n_words", "size"
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, checkpoint(stage(spark, docs, small_sample_dir))
        assert docs.columns == columns
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage[:3] == [
        [*sorted([*range(13), 2]), 17, None],
        [*range(10), 12, None],
        [*range(10), None],
    ]
    assert set(ids_by_stage[3]) == set(ids_by_stage[2]) and len(ids_by_stage[3]) in (
        16,
        17,
    )
    assert_conflicting_columns_preserved(docs.collect())
    exported_df = corpus_pipeline.STAGES[-1][1](spark, docs, small_sample_dir)
    assert [
        doc_id for _, doc_id in collect_sorted_rows(exported_df, "start", "doc_id")
    ] == ids_by_stage[3]


def test_pipeline_writes_token_files_to_output_dir(spark, small_sample_dir, tmp_path):
    rows = corpus_pipeline.run(spark, small_sample_dir, str(tmp_path)).toPandas()
    assert rows.doc_id.value_counts().max() == 2
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.tokens"))
        == 2 * rows.n_tokens.sum()
    )
