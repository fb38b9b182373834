"""Test nearest neighbour search against a brute-force matrix product."""

import math

import numpy as np
import pytest

from skyledger.llm.dimension_scan import TopK, compute_critical_ratios, rotate_vectors
from skyledger.llm.neighbours import build_index
from tests.comparison import collect_sorted_rows
from tests.inputs import make_df
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(results, vectors, k):
    """Assert that scores and ranking are correct, then return the mean recall@k."""
    recalls = []
    for query_id, rows in results.sort_values("rank").groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        assert list(rows.score) == list(scores[rows.vec_id])
        assert list(rows["rank"]) == list(range(1, k + 1))
        ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert list(rows.vec_id) == [
            vec_id for vec_id in ranking if vec_id in rows.vec_id.values
        ]
        recalls.append(len(set(rows.vec_id) & set(ranking[:k])) / k)
    return np.mean(recalls)


def test_recall_with_varying_norms_and_duplicates_spanning_shards(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 40)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[1::3] = vectors[1]
    embeddings_df = make_df(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    ).repartition(4)
    index = build_index(embeddings_df, sample_rows=1000, shard_values=48 * 300)
    results = index.search(embeddings_df.where("vec_id % 20 = 0"), k=10).toPandas()

    assert index.shards.selectExpr("max(length(ids) / 8)").first()[0] < 350
    assert results.query_id.nunique() == 150
    assert (
        check_and_compute_recall(results[results.query_id % 3 != 1], vectors, 10) >= 0.9
    )
    assert (
        check_and_compute_recall(results[results.query_id % 3 == 1], vectors, 10) == 1
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (2, [2]),
        (2, [2]),
        (3, [2, 5]),
        (3, [1, 9]),
        (4, [-1, 1]),
        (None, [9, 9]),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA),
        "score",
        "rank",
    )
    results = build_index(embeddings_df).search(
        embeddings_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted_rows(results) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_critical_ratio_error_rate_matches_significance_level():
    squares = np.random.default_rng(1).normal(size=(50_000, 64)) ** 2
    ratios = squares.cumsum(axis=1)[:, 15:48:16] / squares.sum(axis=1, keepdims=True)
    assert (ratios > compute_critical_ratios(64, 0.02)[:3]).mean(
        axis=0
    ) == pytest.approx(0.02, abs=0.003)


def test_prunes_most_candidates_before_last_block():
    rng = np.random.default_rng(2)
    rotation = np.linalg.qr(rng.normal(size=(128, 128)))[0]
    vectors = rng.normal(size=(20, 128))[np.arange(2000) % 20] + rng.normal(
        0, 0.3, (2000, 128)
    )
    shard = rotate_vectors(np.arange(2000), vectors, rotation)
    queries = rotate_vectors(np.arange(20), vectors[:20], rotation)
    rows_read = []

    class ReadCountingArray(np.ndarray):
        def take(self, rows, axis):
            rows_read.append(len(rows))
            return np.asarray(self).take(rows, axis)

    adaptive = TopK(queries, 5)
    exhaustive = TopK(queries, 5)
    instrumented_shard = shard._replace(
        blocks=[*shard.blocks[:-1], shard.blocks[-1].view(ReadCountingArray)]
    )
    min_scores = np.full(20, -np.inf)
    critical_ratios = compute_critical_ratios(128, 0.001)
    adaptive.scan(
        instrumented_shard, range(2000), np.arange(20), min_scores, critical_ratios
    )
    exhaustive.scan_exhaustively(shard)
    assert sum(rows_read) < 0.15 * 20 * 2000
    assert np.isin(adaptive.rows, exhaustive.rows).mean() >= 0.98
