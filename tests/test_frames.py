"""Tests for generic join, ranking and DataFrame helpers, with a focus on data skew."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from skyledger.operators import frames
from skyledger.operators.joins import lookup_join, self_cross_join, salted_join
from skyledger.operators.ranking import top_per_group, with_row_numbers
from tests.comparison import collect_sorted_rows
from tests.inputs import make_df


@pytest.fixture(scope="module")
def unadaptive(spark):
    """Return a session with AQE disabled, so small partitions aren't coalesced and can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_df(spark, hot_key, size=40_000):
    key = when(col("id") % 2 == 0, hot_key).otherwise(col("id") % 5000)
    return spark.range(size, numPartitions=8).select(
        key.cast("long").alias("key"), "id"
    )


def max_partition_fraction(df):
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_lookup_join_matches_standard_join(request, session, how):
    spark = request.getfixturevalue(session)
    facts_df = make_skewed_df(spark, 7, size=4000).union(
        make_df(spark, [(None, 1)], "key long, id long")
    )
    lookup_df = make_df(
        spark, [(7, "a"), (7, "b"), (9, "c"), (None, "d")], "key long, name string"
    )
    expected_df = facts_df.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_across_partitions(unadaptive, hot_key):
    lookup_df = unadaptive.range(5000).selectExpr("id AS key", "-id AS other")
    assert (
        max_partition_fraction(
            salted_join(make_skewed_df(unadaptive, hot_key), lookup_df, ["key"], "left")
        )
        < 0.2
    )


def test_sort_distributes_duplicate_rows_across_partitions(unadaptive):
    duplicates_df = make_skewed_df(unadaptive, 7).select("key")
    assert max_partition_fraction(frames.sort_by_keys(duplicates_df, ["key"])) < 0.25


def test_self_cross_join_matches_cartesian_product(spark):
    values = [1, 1, 2, 3, 4, 5, 6, None]
    pairs_df = self_cross_join(
        make_df(spark, [(value,) for value in values], "n int"), block_rows=3
    )
    assert pairs_df.columns == ["n_1", "n_2"]
    assert Counter(collect_sorted_rows(pairs_df)) == Counter(product(values, values))


def test_row_numbers_are_consecutive_across_partitions_and_ties(unadaptive):
    df = make_skewed_df(unadaptive, None, size=4000).select("key")
    expected = [
        (row_number, key)
        for row_number, (key,) in enumerate(collect_sorted_rows(df), start=1)
    ]
    assert collect_sorted_rows(with_row_numbers(df, ["key"])) == expected


@pytest.mark.parametrize("k", [2, 1500])
def test_top_per_group(spark, k):
    df = spark.range(8000).withColumn("group", col("id") % 2)
    top_df = top_per_group(df, ["group"], ["id"], k)
    assert collect_sorted_rows(top_df) == [(n, n % 2, n // 2 + 1) for n in range(2 * k)]


def test_sort_and_limit_order_nulls_last(spark):
    df = make_df(spark, [(2,), (None,), (1,), (2,)], "n int").repartition(3)
    assert [row.n for row in frames.sort_by_keys(df, ["n"]).collect()] == [
        1,
        2,
        2,
        None,
    ]
    assert collect_sorted_rows(frames.limit_rows(df, 2, ["n"])) == [(1,), (2,)]
    assert frames.limit_rows(df, 3).count() == 3


def test_union_by_name_after_normalizing_columns(spark):
    first_df = make_df(spark, [("a", 1)], "`QUALITY FLAG` string, ID int")
    second_df = make_df(spark, [(1, "a")], "station int, QUALITY_FLAG string")
    union_df = frames.union_tables(
        [frames.normalize_columns(first_df, {"ID": "station"}), second_df]
    )
    assert union_df.columns == ["QUALITY_FLAG", "station"]
    counts_df = frames.table_row_counts(
        {"stacked": union_df, "none": first_df.limit(0)}
    )
    assert collect_sorted_rows(counts_df) == [("none", 0), ("stacked", 2)]


def test_rebalance_creates_four_partitions_per_core(spark):
    balanced_df = frames.rebalance(make_skewed_df(spark, 7))
    assert max_partition_fraction(balanced_df) == pytest.approx(1 / 32, rel=0.02)
