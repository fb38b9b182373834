"""Tests for versioned, keyed and append-only tables."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from skyledger.sources.filesystem import Location
from skyledger.sources.versioned import NoTableError, VersionedTable
from skyledger.streaming.appended import BATCHES_PER_VOLUME, AppendedTable
from skyledger.streaming.keyed import KeyedTable
from tests.comparison import collect_sorted_rows
from tests.inputs import make_df

SCHEMA = "year int, name string"
INITIAL_ROWS = [(2019, "a"), (2020, "b"), (None, "c")]


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "year")
    table.replace(make_df(spark, INITIAL_ROWS, SCHEMA))
    return table


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, tmp_path, table
):
    snapshot_df = table.read()
    table.replace(make_df(spark, [(2020, "new")], SCHEMA), [2020, None])

    reopened = VersionedTable(spark, tmp_path, "year")
    assert collect_sorted_rows(reopened.read()) == [(2019, "a"), (2020, "new")]
    assert collect_sorted_rows(reopened.read([2020, 1999])) == [(2020, "new")]
    assert reopened.partitions() == {2019, 2020}
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert collect_sorted_rows(spark.read.parquet(*reopened.superseded_folders())) == [
        ("b",),
        ("c",),
    ]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "name", when(col("year") == 2020, raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.withColumn("name", col("name").cast("string")))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="year=2019"):
        table.replace(make_df(spark, [(2019, "stray")], SCHEMA), [2020])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_first_commit_creates_table_even_when_empty(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "year")
    with pytest.raises(NoTableError):
        table.read()
    table.replace(make_df(spark, [], SCHEMA))
    assert table.read().columns == ["year", "name"]
    assert table.read().isEmpty()


def test_keyed_table_respects_ordering_across_deletes_replays_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], order=["time"])
    steps = [
        ([("a", 1, False), ("b", 1, False)], [("a", 1), ("b", 1)]),
        ([("a", 5, True)], [("b", 1)]),
        ([("a", 3, False), ("b", 2, False)], [("b", 2)]),
        ([("a", 3, False), ("b", 2, False)], [("b", 2)]),
        ([("a", 6, False), ("b", 0, True)], [("a", 6), ("b", 2)]),
    ]
    for changes, expected in steps:
        table.upsert(make_df(spark, changes, "key string, time int, is_delete boolean"))
        assert collect_sorted_rows(table.read()) == expected
    assert table.tiers.partitions() == {0, 2}


def test_keyed_table_without_ordering_uses_last_write_wins(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    for amount in (5, 9, 1, 3):
        table.upsert(make_df(spark, [(None, amount)], "key string, amount int"))
        assert collect_sorted_rows(table.read()) == [(None, amount)]


def test_opening_long_commit_log_needs_few_existence_checks(
    spark, tmp_path, table, monkeypatch
):
    table.replace(make_df(spark, [(1999, "latest")], SCHEMA))
    first_commit, latest_commit = (
        file.read_text() for file in sorted(tmp_path.glob("commits/*.json"))
    )
    for version in range(2, 1001):
        commit_path = tmp_path / "commits" / f"{version:010d}.json"
        if not commit_path.exists():
            commit_path.write_text(latest_commit if version == 1000 else first_commit)

    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    assert VersionedTable(spark, tmp_path, "year").partitions() == {1999}
    assert len(exists_calls) < 50


def test_batch_appends_are_idempotent_across_volumes(spark, tmp_path):
    table = AppendedTable(spark, tmp_path / "log")
    with pytest.raises(NoTableError):
        table.read()
    for batch_id in (0, BATCHES_PER_VOLUME, BATCHES_PER_VOLUME):
        assert collect_sorted_rows(table.append(spark.range(1), batch_id)) == [
            (0, batch_id)
        ]
    assert collect_sorted_rows(table.read()) == [(0, 0), (0, BATCHES_PER_VOLUME)]
