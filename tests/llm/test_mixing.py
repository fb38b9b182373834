"""Test source mixing: the flow solver against brute force, and samples against their targets."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from skyledger.llm import flow
from skyledger.llm.flow import allocate_capped_shares, min_cost_max_flow
from skyledger.llm.mixing import mix_sources
from skyledger.llm.queries import build_default_mix
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
)


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    caps = {"a": 10, "b": 31, "c": 100, "unweighted": 100}
    shares = allocate_capped_shares(60, {"a": 3, "b": 2, "c": 1}, caps)
    assert shares == {"a": 10, "b": 31, "c": 19, "unweighted": 0}


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_max_flow_matches_brute_force(monkeypatch, seed):
    monkeypatch.setattr(flow, "STEPS_PER_PASS", 1)
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        feasible = inflow <= Counter(quotas) and all(
            outflow[key] <= 2 * sizes[key] for key in sizes
        )
        return feasible, inflow.total(), -(outflow - Counter(sizes)).total()

    solution = min_cost_max_flow(sizes, quotas, max_passes=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([solution[source].get(pattern, 0) for pattern, source in arcs])
        == best_score
    )


def test_overlapping_sources_reach_targets_without_unnecessary_oversampling(spark):
    rng = random.Random(16)
    memberships = [["web"]] * 500 + [["web", "news"], ["news", "web", "web"]] * 100
    memberships += [["book"]] * 100
    rows = [
        (n, "word " * rng.randint(5, 15), sources)
        for n, sources in enumerate(memberships)
    ]
    docs = make_documents_df(spark, rows, "sources array<string>")
    weights = {"web": 5, "news": 2, "book": 2}

    def run_mix(docs, seed):
        mix = mix_sources(docs, col("sources"), weights, scale=0.9, seed=seed)
        return mix, collect_sorted_rows(mix.decisions(), "doc_id", "size", "draws")

    mix, decisions = run_mix(docs, seed=0)
    for source, _, target, routed in mix.quotas.collect():
        assert routed == round(target)
        assert (
            abs(
                sum(size * draws.count(source) for _, size, draws in decisions) - target
            )
            <= 15
        )
    for (_, _, draws), sources in zip(decisions, memberships):
        assert set(draws) <= set(sources) and len(draws) in (
            (1, 2) if sources == ["book"] else (0, 1)
        )
    assert collect_sorted_rows(mix.corpus(), "doc_id") == [
        (n,) for n, _, draws in decisions for _ in draws
    ]
    assert (
        run_mix(docs.repartition(7), seed=0)[1] == decisions != run_mix(docs, seed=1)[1]
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_draws_match_sequential_scan_in_seeded_order(request, session):
    rng = random.Random(17)
    rows = [(n, "word " * rng.choice([0, 1, 1, 2, 40])) for n in range(3000)]
    docs = make_documents_df(request.getfixturevalue(session), rows)
    mix = mix_sources(docs, lit(["a", "b", "c"]), {"a": 3, "b": 7, "c": 1}, scale=1.9)
    shuffled_rows = docs.orderBy(xxhash64(lit(0), "doc_id", "text")).collect()
    quotas = collect_sorted_rows(mix.quotas, "source", "routed")
    source_by_half_word = [
        source for source, routed in quotas for _ in range(2 * routed)
    ]

    expected = {doc_id: [] for doc_id, _ in rows}
    offset = 0
    for doc_id, text in shuffled_rows * 2:
        size = len(text.split())
        if size and 2 * offset + size < len(source_by_half_word):
            expected[doc_id].append(source_by_half_word[2 * offset + size])
        offset += size
    assert dict(mix.decisions().select("doc_id", "draws").collect()) == expected


def test_edge_case_rows_and_source_ordering(spark):
    rows = [(None, "x\ty", None)] * 50 + [
        (1, "w " * 100_000, "é"),
        (2, None, "Z"),
        (3, " ", "a"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows, "source string"), "size", "draws"
    )
    mix = build_default_mix(docs)
    assert collect_sorted_rows(mix.quotas) == [
        ("Z", 0, 0, 0),
        ("a", 0, 0, 0),
        ("é", 100_000, 149_950, 149_950),
        (None, 100, 200, 200),
    ]
    corpus = mix.corpus().collect()
    assert mix.corpus().columns == docs.columns
    copy_counts = Counter((row.doc_id, row.size) for row in corpus)
    assert copy_counts == {(None, "size"): 100, (1, "size"): 1}
    assert_conflicting_columns_preserved(corpus)


def test_caps_draws_of_shared_documents_and_excludes_rows_without_source(spark):
    rows = [(1, "a b c d", ["x", "y"]), (2, "e f", None), (3, "g h", [])]
    docs = make_documents_df(spark, rows, "sources array<string>")
    mix = mix_sources(docs, col("sources"), {"x": 1, "y": 1}, scale=2)
    assert mix.quotas.agg(F.sum("target"), F.sum("routed")).first() == (16, 8)
    assert collect_sorted_rows(mix.corpus(), "doc_id") == [(1,), (1,)]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_quota_boundary_can_fall_between_duplicate_rows(request, session):
    range_df = request.getfixturevalue(session).range(6000, numPartitions=13)
    docs = range_df.selectExpr("bigint(null) AS doc_id", "'two words' AS text")
    mix = mix_sources(docs, lit(["a", "b"]), {"a": 1, "b": 8}, scale=1.5)
    draw_counts = Counter(tuple(row.draws) for row in mix.decisions().collect())
    assert draw_counts == {("a", "b"): 1000, ("b", "b"): 2000, ("b",): 3000}
