"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm import chosen_path, overlap
from skyledger.llm.arrays import splitmix64
from skyledger.llm.chosen_path import PathSearch, find_candidate_edges, min_hash_tokens
from skyledger.llm.similarity import drop_near_duplicates, with_duplicate_clusters
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_text,
    words,
)


def brute_force_similarity_classes(rows):
    """Return each document's ID, cluster ID and number of near-duplicate matches."""
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1)) if tokens
        }
    degrees = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        n_shared = len(set_a & set_b)
        if n_shared and 5 * n_shared >= 4 * (len(set_a) + len(set_b) - n_shared):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if b not in clusters[a]:
                clusters.update(
                    dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
                )
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def apply_random_edits(rng, original, num_edits):
    tokens = list(original)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_clusters_duplicates_chains_borderline_pairs_and_edge_cases(spark):
    rng = random.Random(8)
    chain_words = words(rng, 400)
    long_words = words(rng, 120_000)
    unique_words = [f"w{n}" for n in range(24)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 280, 7)),
        *(" ".join(unique_words[:count]) for count in (24, 20, 16)),
        *(
            " ".join(long_words),
            apply_random_edits(rng, long_words, 50),
            " ".join(long_words[:60_000]),
        ),
        *("Two  Words", "two\nwords", "words two"),
        *(generate_text(rng, 50) for _ in range(40)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = with_duplicate_clusters(
        with_conflicting_columns(make_documents_df(spark, rows), "class_id")
    ).collect()
    assert sorted(
        (row.doc_id, row.class_id, row.n_links) for row in result
    ) == brute_force_similarity_classes(rows)
    assert_conflicting_columns_preserved(result)


def test_splits_and_tiles_skewed_buckets_without_losing_edges(spark):
    rng = random.Random(9)
    original = words(rng, 150)
    passage = generate_text(rng, 60)
    texts = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3, 6]))
        for _ in range(200)
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.choice([3, 8, 40, 90]))}"
        for _ in range(150)
    ]
    rows = list(enumerate(texts))
    search = PathSearch(bucket_limit=20)
    result = with_duplicate_clusters(
        make_documents_df(spark, rows), search, block_bytes=100_000
    )
    assert collect_sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == brute_force_similarity_classes(rows)


def test_splits_group_of_templated_pages_without_losing_edges(spark, monkeypatch):
    rng = random.Random(10)
    original_divided_groups = overlap.divided_groups
    split_stats = []

    def spy_divided_groups(verifier, members_df):
        regrouped_df = original_divided_groups(verifier, members_df)
        split_stats.append(
            (
                members_df.count(),
                collect_sorted_rows(regrouped_df.groupBy("group").count(), "count"),
            )
        )
        return regrouped_df

    monkeypatch.setattr(overlap, "divided_groups", spy_divided_groups)
    template = words(rng, 104)
    pages = [template + words(rng, rng.randint(30, 50)) for _ in range(400)]
    texts = [
        *map(" ".join, pages),
        *(apply_random_edits(rng, page, rng.randint(1, 4)) for page in pages[:60]),
    ]
    # With 25 extra words, a page's similarity to the bare template is exactly at the threshold.
    texts += [
        " ".join(template + words(rng, n_extra))
        for n_extra in (0, 0, 3, 12, 13, 25, 26)
    ]
    rows = list(enumerate(texts))
    search = PathSearch(bucket_limit=20)
    result = with_duplicate_clusters(
        make_documents_df(spark, rows), search, block_bytes=50_000
    )
    assert collect_sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == brute_force_similarity_classes(rows)
    [(input_count, group_sizes)] = split_stats
    assert input_count > 400 and max(group_sizes) <= (10,)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similar_pairs_stay_in_same_group_after_split(
    spark_without_broadcasts, threshold
):
    rng = random.Random(11)
    offsets = [100 * chain + 5 * step for chain in range(3) for step in range(10)] * 8
    token_sets = [
        {offset + rng.randrange(6) for _ in range(rng.randint(1, 9))}
        for offset in offsets
    ]
    rows = [
        (0, bytes([n]), 1, " ".join(map(str, tokens)).encode())
        for n, tokens in enumerate(token_sets)
    ]
    schema = "group long, digest binary, copies long, text binary"
    members_df = spark_without_broadcasts.createDataFrame(rows, schema)
    regrouped_df = overlap.divided_groups(
        overlap.JaccardVerifier(threshold, 1), members_df
    )
    groups = {row.digest[0]: row.group for row in regrouped_df.collect()}
    assert len(set(groups.values())) >= 3
    for (a, set_a), (b, set_b) in combinations(enumerate(token_sets), 2):
        assert (
            len(set_a & set_b) / len(set_a | set_b) < threshold
            or groups[a] == groups[b]
        )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (1, "d"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, None), (6, None)]), "class_id", "leads"
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(1, "A b"), (1, "d"), (5, None), (6, None), (None, "c")]
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "class_id") == [
        (*row, "class_id") for row in expected
    ]


def test_single_run_recall_at_threshold_matches_estimate():
    search, num_pairs = PathSearch(), 1000
    elements = splitmix64(np.arange(100 * num_pairs)).reshape(num_pairs, 100)
    sides = elements[:, :90], elements[:, 10:]
    tokens = [min_hash_tokens(side.ravel(), np.full(num_pairs, 90)) for side in sides]
    rows = np.arange(num_pairs)
    paths = [
        chosen_path._extend_paths(search, side, rows, splitmix64(rows)).to_pylist()
        for side in tokens
    ]
    collision_rate = np.mean(
        [bool(set(left) & set(right)) for left, right in zip(*paths)]
    )
    assert collision_rate == pytest.approx(
        search.recall_after([search.stride]), abs=0.05
    )


def test_adds_runs_when_split_depth_exceeds_plan(spark, monkeypatch):
    root_batches = []

    def fake_follow_paths(_search, sets, roots):
        root_batches.append(set(roots))
        return sets, 40

    monkeypatch.setattr(chosen_path, "_follow_paths", fake_follow_paths)
    find_candidate_edges(PathSearch(), spark.range(0))
    assert len(root_batches) == 2
    assert PathSearch().recall_after([40] * len(set.union(*root_batches))) >= 0.99


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"recall": 1}, {"threshold": 0.05}]
)
def test_rejects_infeasible_settings(settings):
    with pytest.raises(ValueError):
        PathSearch(**settings)
