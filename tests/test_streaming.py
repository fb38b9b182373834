"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

from datetime import timedelta
from pathlib import Path
from time import monotonic

import pyarrow.parquet as pq
import pytest

from skyledger.queries.catalog import catalog
from skyledger.sources.dataset import Dataset
from skyledger.streaming.archive import ArchiveLoad, CountryPrecipitation
from skyledger.streaming.job import STATE_SETTINGS
from skyledger.streaming.observations import (
    UnmatchedMinimums,
    RecordAlerts,
    TemperaturePairs,
)
from skyledger.streaming.traffic import UploadSessions
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.inputs import (
    FEED_START,
    TABLE_SCHEMAS,
    arrow_table,
    message,
    observation,
    write_lines,
    write_tables,
)
from tests.stops import stop_at_commit

STREAMED_TABLES = {
    "stream_archive_load": "daily_lines",
    "stream_country_precipitation": "daily",
    "stream_update_upsert": "daily_updates",
    "stream_tmin_without_tmax": "daily_updates",
    "stream_temperature_pairs": "daily_updates",
    "stream_record_alerts": "daily_updates",
    "stream_arrival_windows": "daily_updates",
    "stream_upload_sessions": "daily_updates",
}


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with few shuffle partitions.

    Each stateful operator opens one state store per partition, which is slow.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def write_input_batch(data_dir: Path, table_name: str, rows: list) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_file = data_dir / "draft"
    pq.write_table(arrow_table(rows, TABLE_SCHEMAS[table_name]), staging_file)
    staging_file.rename(table_dir / f"arrival-{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_matches_sql_with_out_of_order_input_and_replayed_batch(
    spark, awkward_tables, tmp_path, name, streamed
):
    query = catalog()[name]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for table_name, rows in awkward_tables.items():
        write_input_batch(
            data_dir, table_name, rows[0::3] if table_name == streamed else rows
        )
    query.run(spark, data_dir, output_dir)
    write_input_batch(data_dir, streamed, awkward_tables[streamed][1::3])
    query.run(spark, data_dir, output_dir)

    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in (output_dir / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    write_input_batch(data_dir, streamed, awkward_tables[streamed][2::3])
    assert_same_table(
        query.run(spark, data_dir, output_dir), run_sql(query.sql, data_dir)
    )


def test_year_files_load_exactly_once_after_crash_between_table_and_count_commits(
    spark, tmp_path
):
    job = ArchiveLoad(spark, tmp_path / "output")
    dataset = Dataset(spark, tmp_path)
    assert job.result().isEmpty()
    write_lines(tmp_path / "delivery" / "2020.csv.gz", ["a,20200101,TMAX,1,,,,"] * 2)
    with stop_at_commit(1, after=True):
        job.catch_up(dataset.delivery_line_stream())

    write_lines(
        tmp_path / "delivery" / "2013.csv.gz", ["a,x,PRCP,oops", "", "a,x,WT01,1"]
    )
    counts_df = job.catch_up(dataset.delivery_line_stream())
    assert collect_sorted_rows(counts_df) == [
        ("2013.csv.gz", "PRCP", 1, 0),
        ("2020.csv.gz", "TMAX", 2, 2),
    ]
    assert job.observations.read().count() == 4


def test_precipitation_streams_from_year_files(spark, published_dir, tmp_path):
    dataset = Dataset(spark, published_dir)
    means_df = CountryPrecipitation(spark, tmp_path, dataset.countries()).catch_up(
        dataset.daily_stream(maxFilesPerTrigger="2")
    )
    assert collect_sorted_rows(means_df) == [
        ("New Zealand", 2019, 1, 4.0),
        ("United States", 2020, 1, 0.0),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_empty_archive_produces_no_record_alerts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, daily_updates=[message(1, 0, "a", "20201201", "TMAX", 999)]
    )
    assert catalog()["stream_record_alerts"].run(spark, data_dir).isEmpty()


def test_running_job_adds_removes_and_restores_unmatched_minimum(spark, tmp_path):
    steps = [
        (message(1, 0, "a", "d", "TMIN", 5), [("a", "d", 5.0, False)]),
        (message(2, 1, "a", "d", "TMAX", 9), []),
        (message(3, 2, "a", "d", "TMAX", None, delete=True), [("a", "d", 5.0, True)]),
    ]
    write_input_batch(tmp_path, "daily_updates", [])
    job = UnmatchedMinimums(spark, tmp_path / "output")
    streaming_query = job.start(
        Dataset(spark, tmp_path).update_stream(), every="100 milliseconds"
    )
    try:
        for update, expected in steps:
            write_input_batch(tmp_path, "daily_updates", [update])
            streaming_query.processAllAvailable()
            assert collect_sorted_rows(job.result()) == expected
    finally:
        streaming_query.stop()


def test_late_message_merges_two_sessions(spark, tmp_path):
    job = UploadSessions(spark, tmp_path / "output")
    dataset = Dataset(spark, tmp_path)
    write_input_batch(
        tmp_path,
        "daily_updates",
        [message(n, n, "a", None, None, None) for n in (0, 60)],
    )
    assert job.catch_up(dataset.update_stream()).count() == 2

    write_input_batch(
        tmp_path, "daily_updates", [message(30, 30, "a", None, None, None)]
    )
    sessions_df = job.catch_up(dataset.update_stream())
    assert collect_sorted_rows(sessions_df) == [
        ("a", FEED_START, FEED_START + timedelta(hours=1), 3, None)
    ]
    assert "Window" not in sessions_df._jdf.queryExecution().optimizedPlan().toString()


def test_temperature_pairs_match_across_midnight_restart_and_at_24_hour_boundary(
    spark, tmp_path
):
    job = TemperaturePairs(spark, tmp_path / "output")
    dataset = Dataset(spark, tmp_path)
    initial_updates = [
        message(1, 1439, "a", "d", "TMAX", 9),
        message(2, 1441, "a", "d", "TMIN", 2),
    ]
    write_input_batch(tmp_path, "daily_updates", initial_updates)
    assert collect_sorted_rows(job.catch_up(dataset.update_stream())) == [
        (1, 2, "a", "d", 7)
    ]

    minute_by_update_id = {3: -1, 4: -1.001, 5: 2879, 6: 2879.001}
    new_updates = [
        message(n, minute, "a", "d", "TMIN", n)
        for n, minute in minute_by_update_id.items()
    ]
    new_updates.append(message(7, 1439, "a", "d", "TMIN", 0, time=""))
    write_input_batch(tmp_path, "daily_updates", initial_updates + new_updates)
    pairs_df = TemperaturePairs(spark, tmp_path / "output").catch_up(
        dataset.update_stream()
    )
    assert collect_sorted_rows(pairs_df) == [(1, n, "a", "d", 9 - n) for n in (2, 3, 5)]


def test_hot_key_runtime_is_comparable_to_uniform_keys(spark, tmp_path):
    def measure_runtime(num_stations: int) -> float:
        join_sides = [(0, "TMAX"), (5000, "TMIN")]
        updates = [
            message(
                2 * n + side, minute + n / 10, str(n % num_stations), "d", element, 1
            )
            for n in range(4000)
            for side, (minute, element) in enumerate(join_sides)
        ]
        data_dir = write_tables(tmp_path / str(num_stations), daily_updates=updates)
        start = monotonic()
        assert catalog()["stream_temperature_pairs"].run(spark, data_dir).isEmpty()
        return monotonic() - start

    baseline_seconds = measure_runtime(num_stations=4000)
    assert measure_runtime(num_stations=1) < 3 * baseline_seconds + 5


def test_record_alerts_do_not_reread_archive_after_restart(spark, tmp_path):
    def run_alerts(read_daily):
        job = RecordAlerts(spark, tmp_path / "output", read_daily)
        return collect_sorted_rows(
            job.catch_up(Dataset(spark, tmp_path).update_stream()), "update_id"
        )

    write_input_batch(tmp_path, "daily", [observation("a", "20011205", "TMAX", 100)])
    write_input_batch(
        tmp_path, "daily_updates", [message(1, 0, "a", "20201201", "TMAX", 100)]
    )
    assert run_alerts(Dataset(spark, tmp_path).daily) == []
    write_input_batch(
        tmp_path, "daily_updates", [message(2, 0, "a", "20201202", "TMAX", 101)]
    )
    assert run_alerts(lambda: pytest.fail("the archive was read again")) == [(2,)]
