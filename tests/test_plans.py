"""Tests for batch job outputs, crash recovery and idempotency."""

import csv
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from skyledger.plans import exports
from skyledger.plans.analysis import run_analysis
from skyledger.plans.archive import (
    LoadedYears,
    load_year_table,
    split_by_quality,
    write_shards,
    year_table,
)
from skyledger.plans.deliveries import DeliveryStore
from skyledger.plans.history import RevisionHistory
from skyledger.plans.maintenance import (
    StoredArchive,
    refresh_inventory,
    refresh_station_year_means,
)
from skyledger.queries.coverage import archive_row_counts
from skyledger.queries.loading import daily_load_quarantine
from skyledger.schemas import DAILY_COLUMNS, DELIVERY_LINE_SCHEMA, UPDATE_SCHEMA
from skyledger.sources import archive as year_files
from skyledger.sources.dataset import Dataset
from tests.comparison import collect_sorted_rows
from tests.inputs import (
    FEED_START,
    make_daily_df,
    make_df,
    message,
    observation,
    write_lines,
    write_tables,
)
from tests.stops import SimulatedCrash, stop_at_commit


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def is_cached(df) -> bool:
    return (
        "InMemoryRelation"
        in df.select("*")._jdf.queryExecution().withCachedData().toString()
    )


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    parts = [part.read_text().splitlines() for part in sorted(folder.glob("*.csv"))]
    return [row for lines in parts for row in csv.DictReader(lines)]


@pytest.fixture
def scans(monkeypatch) -> Counter:
    """Count the scans of each year file."""
    counts = Counter()
    original_read = year_files.read_daily_files

    def read_spy(spark, paths):
        counts.update(Path(path).name.removesuffix(".csv.gz") for path in paths)
        return original_read(spark, paths)

    monkeypatch.setattr(year_files, "read_daily_files", read_spy)
    return counts


def test_analysis_scans_archive_once(spark, published_dir, tmp_path, scans):
    counts = dict(collect_sorted_rows(run_analysis(spark, published_dir, tmp_path)))
    assert (counts["temperature_extract"], counts["country_yearly_precipitation"]) == (
        3,
        2,
    )
    assert scans == {"2019": 1, "2020": 1, "undated": 1}


def test_analysis_keeps_completed_outputs_and_rewrites_partial_output(
    spark, published_dir, tmp_path, monkeypatch
):
    def crash_after_partial_write(_dataset, path, pattern):
        write_lines(Path(path) / "part-00000.csv", ["station_id", pattern])
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(exports, "export_temperature_extract", crash_after_partial_write)
        run_analysis(spark, published_dir, tmp_path)
    completed_files = list_part_files(tmp_path) - list_part_files(
        tmp_path / "temperature_extract"
    )

    assert dict(collect_sorted_rows(run_analysis(spark, published_dir, tmp_path))) == {
        "station_profile_build": 4,
        "country_station_counts": 3,
        "state_station_counts": 1,
        "country_station_distances": 9,
        "temperature_extract": 3,
        "country_yearly_precipitation": 2,
        "rainfall_map_classes": 2,
    }
    assert completed_files and completed_files <= list_part_files(tmp_path)
    distances = [
        row["distance_km"][:3]
        for row in read_csv_rows(tmp_path / "country_station_distances")
    ]
    assert distances == ["478", "478", "0.0", "0.0", "", "", "", "", ""]
    names = {
        row["country_name"]
        for row in read_csv_rows(tmp_path / "country_station_counts")
    }
    assert 'Île "Z", North' in names

    with pytest.raises(ValueError, match="other parameters"):
        run_analysis(spark, published_dir, tmp_path, country="US")


def test_analysis_writes_nothing_if_an_input_is_missing(spark, tmp_path):
    write_lines(tmp_path / "input" / "stations", [""])
    with pytest.raises(FileNotFoundError, match="daily.*inventory.*map_regions"):
        run_analysis(spark, tmp_path / "input", tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_profiles_are_stored_with_an_array_of_elements(spark, published_dir, tmp_path):
    exports.store_station_profiles(
        Dataset(spark, published_dir), str(tmp_path / "profiles")
    )
    stored_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "profiles")), "station_id", "elements"
    )
    assert stored_rows[:2] == [("NZM00000001", ["TMAX", "TMIN"]), ("NZM00000002", None)]


def test_loaded_years_stay_cached_until_released(spark, published_dir):
    with LoadedYears(Dataset(spark, published_dir)) as cache:
        recent_df = cache.load("recent", [2020, 2021])
        assert collect_sorted_rows(cache.row_counts()) == [("all", 6), ("recent", 3)]
        assert is_cached(cache["recent"])
    assert not is_cached(recent_df)


def test_row_counts_scan_each_file_once_and_keep_selections_cached(
    spark, published_dir, scans
):
    with LoadedYears(Dataset(spark, published_dir)) as cache:
        counts_df = archive_row_counts(spark, published_dir, 2019, 2020, keep_in=cache)
        assert dict(collect_sorted_rows(counts_df)) == {
            "2019": 2,
            "2020": 3,
            "2019-2020": 5,
            "all": 6,
        }
        assert scans == {"2019": 1, "2020": 1, "undated": 1}
        cache.release("2019-2020")
        write_lines(Path(published_dir) / "daily" / "2020.csv.gz", [])
        assert cache["2020"].count() == 3


def test_year_is_cached_in_one_job_and_counted_once_across_selections(
    spark, published_dir
):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    with LoadedYears(Dataset(spark, published_dir)) as cache:
        initial_job_ids = set(get_job_ids())
        cache.load("both", [2019, 2020])
        cache.load("last", [2020])
        assert len(set(get_job_ids()) - initial_job_ids) <= 2
        plan = cache.row_counts()._jdf.queryExecution().executedPlan().toString()
        assert plan.count("InMemoryRelation") == 2


def test_load_eagerly_caches_all_columns(spark, published_dir):
    dataset = Dataset(spark, published_dir)
    expected = collect_sorted_rows(dataset.daily([2020]))
    with LoadedYears(dataset) as cache:
        recent_df = cache.load("recent", [2020])
        write_lines(Path(published_dir) / "daily" / "2020.csv.gz", [])
        assert collect_sorted_rows(recent_df) == expected


def test_row_counts_include_duplicates_nulls_and_empty_selections(spark, published_dir):
    write_lines(Path(published_dir) / "daily" / "2018.csv.gz", [",20180101,,,,,,"] * 2)
    selections = {
        "odd": [2018],
        "early": [2018, 2019],
        "late": [2019, 2020],
        "absent": [1900],
    }
    with LoadedYears(Dataset(spark, published_dir)) as cache:
        assert collect_sorted_rows(cache.row_counts()) == [("all", 8)]
        for name, years in {**selections, "none": []}.items():
            cache.load(name, years)
        counts = dict(collect_sorted_rows(cache.row_counts()))
    assert counts == {"odd": 2, "early": 4, "late": 5, "absent": 0, "none": 0, "all": 8}


def test_rainfall_map_combines_multiple_yearly_mean_files(spark, tmp_path):
    regions = list(enumerate([" côte ", "B", "b", "C", "No data", None]))
    parts = [
        ["CÔTE,2019,10", "B,2019,5"],
        ["CÔTE,2020,30", "C,2020,110", "Off the map,2020,900"],
    ]
    for index, lines in enumerate(parts):
        write_lines(
            tmp_path / "means" / f"{index}.csv", ["country_name,year,avg_prec", *lines]
        )
    dataset = Dataset(spark, write_tables(tmp_path, map_regions=regions))
    classes_df = exports.rainfall_map(dataset, str(tmp_path / "means"))
    assert collect_sorted_rows(
        classes_df, "region_id", "average_rainfall", "class_id"
    ) == [
        *[(0, 20, 2), (1, 5, 1), (2, 5, 1), (3, 110, 9)],
        *[(4, None, None), (5, None, None)],
    ]


def test_year_table_resumes_and_reloads_single_years(spark, published_dir, tmp_path):
    dataset = Dataset(spark, published_dir)
    with stop_at_commit(2):
        load_year_table(dataset, tmp_path, years_at_once=1)
    loaded_df = load_year_table(dataset, tmp_path)
    assert collect_sorted_rows(loaded_df, *DAILY_COLUMNS) == collect_sorted_rows(
        dataset.daily()
    )

    write_lines(
        Path(published_dir) / "daily" / "2020.csv.gz", ["A,20200229,TMAX,1,,,,"]
    )
    assert load_year_table(dataset, tmp_path).count() == 6
    reloaded_df = load_year_table(dataset, tmp_path, reload=[2020])
    assert collect_sorted_rows(reloaded_df, "year", "parsed_date") == [
        (2019, date(2019, 1, 1)),
        (2019, date(2019, 1, 1)),
        (2020, date(2020, 2, 29)),
        (None, None),
    ]
    assert len(list(tmp_path.rglob("year=2019"))) == 1


def test_rows_in_wrong_year_file_are_stored_once_in_correct_partition(
    spark, published_dir, tmp_path
):
    dataset = Dataset(spark, published_dir)
    year_file = Path(published_dir) / "daily" / "2020.csv.gz"
    write_lines(
        year_file, ["A,20190505,TMAX,1,,,,", "A,,TMAX,2,,,,", "A,20200505,TMAX,3,,,,"]
    )
    other_file_rows = [(2019, 4), (2019, 180), (None, 9)]
    for reload_years in ([], [2019, 2020, None]):
        stored_rows = collect_sorted_rows(
            load_year_table(dataset, tmp_path, reload_years), "year", "value"
        )
        assert Counter(stored_rows) == Counter(
            [*other_file_rows, (2019, 1), (None, 2), (2020, 3)]
        )
    write_lines(year_file, [])
    load_year_table(dataset, tmp_path, reload=[2020])
    assert (
        collect_sorted_rows(year_table(spark, tmp_path).read(), "year", "value")
        == other_file_rows
    )


def test_shards_are_balanced_and_match_archive(spark, awkward_dir, tmp_path):
    daily_df = Dataset(spark, awkward_dir).daily()
    shards_df = write_shards(daily_df, str(tmp_path / "shards"), cores=4)
    shard_sizes = dict(collect_sorted_rows(shards_df.groupBy("shard").count()))
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(16), daily_df.count() / 16), rel=0.01
    )
    assert collect_sorted_rows(shards_df.drop("shard")) == collect_sorted_rows(daily_df)


def test_shards_preserve_station_locality_and_stay_balanced(spark, tmp_path):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "id % 15000 AS station", "id AS value"
    )
    shards_df = write_shards(df, str(tmp_path / "shards"), cores=1)
    shard_sizes = dict(collect_sorted_rows(shards_df.groupBy("shard").count()))
    assert shard_sizes == pytest.approx(dict.fromkeys(range(4), 15_000), rel=0.01)
    assert shards_df.select("station", "shard").distinct().count() < 1.2 * 15_000

    reversed_df = df.sortWithinPartitions(df.value.desc()).localCheckpoint()
    assert collect_sorted_rows(
        write_shards(reversed_df, str(tmp_path / "again"), cores=1)
    ) == collect_sorted_rows(shards_df)
    assert collect_sorted_rows(shards_df.drop("shard")) == collect_sorted_rows(df)


def test_quality_split_stores_each_row_unchanged_in_one_output(spark, tmp_path):
    rows = [observation("a", "x", "TMAX", 1, flag) for flag in ("I", "i", None)]
    split_by_quality(make_daily_df(spark, rows), str(tmp_path / "split"))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "split/output=quarantine"))
        )
        == rows[:1]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "split/output=clean")))
        == rows[1:]
    )


def test_delivery_load_is_idempotent_and_appends_new_deliveries(spark, tmp_path):
    valid_line = "USC00000001,20200101,TMAX,1.5,,,,0700"
    malformed_line = " USC00000001,2020"
    rows = [("2020.csv.gz", line) for line in (valid_line, valid_line, malformed_line)]
    lines_df = make_df(spark, rows, DELIVERY_LINE_SCHEMA)
    store = DeliveryStore(spark, tmp_path)
    with stop_at_commit(2):
        store.load(lines_df, delivery=1)
    store.load(lines_df, delivery=1)
    assert (
        collect_sorted_rows(store.observations.read(), "obs_date", "value")
        == [(date(2020, 1, 1), 1.5)] * 2
    )
    assert collect_sorted_rows(store.quarantine.read()) == [
        ("2020.csv.gz", "field_count", malformed_line, 1)
    ]

    store.load(lines_df, delivery=2)
    counts = collect_sorted_rows(store.outcome_counts(), "outcome", "line_count")
    assert counts == [("accepted", 4), ("field_count", 2)]


def test_default_load_appends_new_delivery_and_skips_duplicate(spark, tmp_path):
    first_delivery = [
        ("2020.csv.gz", "USC00000001,20200101,TMAX,1,,,,"),
        ("2020.csv.gz", "cut"),
    ]
    for index, (lines, expected_count) in enumerate(
        [(first_delivery, 2), (first_delivery[:1], 3), (first_delivery[::-1], 3)]
    ):
        data_dir = write_tables(tmp_path / str(index), daily_lines=lines)
        counts_df = daily_load_quarantine(spark, data_dir, tmp_path / "store")
        assert sum(row.line_count for row in counts_df.collect()) == expected_count


@pytest.fixture
def daily(spark):
    rows = [
        ("20180101", 1),
        ("20190101", 2),
        ("20200101", 3),
        ("20200101", 4),
        ("20200102", 10),
    ]
    return make_daily_df(
        spark, [observation("a", day, "TMAX", value) for day, value in rows]
    )


@pytest.fixture
def feed(spark):
    messages = [
        message(1, 9, "a", "20200101", "TMAX", 20),
        message(2, 5, "a", "20200101", "TMAX", 99),
        message(3, 0, "a", "20190101", "TMAX", None, delete=True),
        *[message(4, 0, None, "20180101", "TMAX", 7)] * 2,
    ]
    return make_df(spark, messages, UPDATE_SCHEMA)


def test_merge_is_crash_safe_and_idempotent_and_skips_unaffected_years(
    spark, tmp_path, daily, feed
):
    archive = StoredArchive(spark, tmp_path)
    archive.create(daily)
    with stop_at_commit(2):
        archive.merge(feed)
    assert collect_sorted_rows(archive.read(), *DAILY_COLUMNS) == collect_sorted_rows(
        daily
    )

    for _ in range(2):
        archive.create(daily)
        archive.merge(feed)
        merged_rows = collect_sorted_rows(
            archive.read(), "obs_date", "value", "update_id"
        )
        assert merged_rows == [
            ("20180101", 1, None),
            ("20200101", 20, 1),
            ("20200102", 10, None),
        ]
        assert collect_sorted_rows(archive.rejected.read(), "update_id") == [(4,)]
    assert len(list(tmp_path.rglob("year=2018"))) == 1


@pytest.mark.parametrize("compact", [False, True])
def test_stale_updates_do_not_overwrite_rows_or_undo_deletes(
    spark, tmp_path, daily, feed, compact
):
    archive = StoredArchive(spark, tmp_path)
    archive.create(daily)
    archive.merge(feed)
    merged_rows = collect_sorted_rows(archive.read())
    if compact:
        archive.compact()
        assert not archive.changes.tiers.partitions()

    base_files = list_part_files(tmp_path / "observations")
    stale_updates = [
        message(8, 1, "a", "20200101", "TMAX", 77),
        message(9, -1, "a", "20190101", "TMAX", 5),
    ]
    archive.merge(make_df(spark, stale_updates, UPDATE_SCHEMA))
    assert collect_sorted_rows(archive.read()) == merged_rows
    archive.merge(
        make_df(spark, [message(7, 60, "a", "20190101", "TMAX", 6)], UPDATE_SCHEMA)
    )
    assert collect_sorted_rows(archive.read([2019]), "value", "update_id") == [(6, 7)]
    assert list_part_files(tmp_path / "observations") == base_files


def test_history_handles_late_updates_and_replayed_feed(spark, tmp_path, daily):
    def make_updates_df(*events):
        key = "a", "20200101", "TMAX"
        rows = [
            message(n, minute, *key, value, delete=value == 0)
            for n, minute, value in events
        ]
        return make_df(spark, rows, UPDATE_SCHEMA)

    def get_validity_periods():
        rows = collect_sorted_rows(history.read().filter("obs_date = '20200101'"))
        return [
            (*row[3:5], *[t and (t - FEED_START).seconds for t in row[5:7]])
            for row in rows
        ]

    history = RevisionHistory(spark, tmp_path)
    history.create(daily)
    history.apply(
        make_updates_df((1, 1, 4), (2, 1.5, 7), (3, 2, 0), (4, 3, 7), (5, 4, 7))
    )
    assert get_validity_periods() == [
        (1, 4, None, 90),
        (2, 7, 90, 120),
        (3, 7, 180, None),
    ]
    with stop_at_commit(2):
        history.apply(make_updates_df((6, 2, 7), (7, 1, 7)))
    for _ in range(2):
        history.apply(make_updates_df((6, 2, 7), (7, 1, 7)))
        assert get_validity_periods() == [(1, 4, None, 60), (2, 7, 60, None)]
    snapshot_df = history.as_of(FEED_START + timedelta(minutes=1))
    assert collect_sorted_rows(snapshot_df, "value") == [(1,), (2,), (7,), (10,)]


def test_means_refresh_scans_only_affected_years(spark, published_dir, tmp_path, scans):
    read_years = Dataset(spark, published_dir).daily
    refresh_station_year_means(read_years, make_df(spark, [], UPDATE_SCHEMA), tmp_path)
    scans.clear()
    updates_df = make_df(
        spark, [message(1, 0, "NZM00000001", "20190102", "TMAX", 200)], UPDATE_SCHEMA
    )
    means_df = refresh_station_year_means(read_years, updates_df, tmp_path)
    assert collect_sorted_rows(
        means_df.filter("touched"), "row_count", "avg_value"
    ) == [(2, 190)]
    assert scans == {"2019": 1}


def test_means_refresh_updates_only_affected_groups(tmp_path, daily, feed):
    for _ in range(2):
        assert collect_sorted_rows(
            refresh_station_year_means(lambda _years: daily, feed, tmp_path)
        ) == [
            ("a", 2018, "TMAX", 1, 1.0, False),
            ("a", 2020, "TMAX", 2, 15.0, True),
        ]
    assert len(list(tmp_path.rglob("year=2018"))) == 1


def test_repeated_inventory_refresh_writes_nothing(spark, tmp_path, daily):
    inventory_rows = [("a", "TMAX", 2019, 2025), ("a", "PRCP", None, 1999)]
    schema = "station_id string, element string, first_year int, last_year int"
    inventory_df = make_df(spark, inventory_rows, schema)
    expected = [("a", "PRCP", None, 1999, "kept"), ("a", "TMAX", 2018, 2025, "widened")]
    assert (
        collect_sorted_rows(refresh_inventory(inventory_df, daily, tmp_path))
        == expected
    )
    written_files = list_part_files(tmp_path)
    assert (
        collect_sorted_rows(refresh_inventory(inventory_df, daily, tmp_path))
        == expected
    )
    assert list_part_files(tmp_path) == written_files
