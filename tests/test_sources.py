"""Tests for readers and writers. All file contents, including malformed lines, are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from skyledger.sources import archive, fixed_width
from skyledger.sources.dataset import Dataset
from skyledger.sources.delivery import read_daily
from skyledger.sources.filesystem import Location
from skyledger.sources.folders import read_csv_folder, write_csv, write_parquet
from skyledger.sources.scratch import release, scratch_scope, stash, stash_measured
from tests.comparison import collect_sorted_rows
from tests.inputs import make_df, write_lines


@pytest.fixture
def archive_dir(tmp_path):
    root = tmp_path / "daily"
    write_lines(root / "2019.csv.gz", ["NZM00000001,20190101,TMAX,1.5,,,S,0700"])
    write_lines(
        root / "2020.csv.gz" / "part-0.csv.gz",
        ["NZM00000001,20200101,TMAX,oops,T,I,S,"],
    )
    write_lines(root / "2020.csv.gz" / "part-1.csv.gz", ["NZM00000001,20200102,TMIN"])
    write_lines(root / "undated.csv.gz", [",,,,,,,"])
    write_lines(root / "readme.txt", ["not an observation"])
    return str(root)


def test_archive_reader_preserves_text_and_nulls_only_malformed_fields(
    spark, archive_dir
):
    assert collect_sorted_rows(archive.read_daily_archive(spark, archive_dir)) == [
        ("NZM00000001", "20190101", "TMAX", 1.5, None, None, "S", "0700"),
        ("NZM00000001", "20200101", "TMAX", None, "T", "I", "S", None),
        ("NZM00000001", "20200102", "TMIN", None, None, None, None, None),
        (None,) * 8,
    ]


def test_reads_only_files_for_selected_years(spark, archive_dir):
    selected_df = archive.read_daily_years(spark, archive_dir, [2018, 2019])
    assert [Path(file).name for file in selected_df.inputFiles()] == ["2019.csv.gz"]
    assert archive.read_daily_years(spark, archive_dir, [2018]).count() == 0
    assert Dataset(spark, Path(archive_dir).parent).years() == {2019, 2020, None}


def test_missing_archive_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        archive.read_daily_archive(spark, str(tmp_path / "absent"))


def test_delivery_reader_casts_fields_and_adds_source_file(spark, tmp_path):
    paths = [
        write_lines(
            tmp_path / "2019.csv.gz", ['"A,20190229,TMAX,1e3,,,S,0700,more', "", "  "]
        ),
        write_lines(tmp_path / "2020.csv.gz" / "part-0.gz", ["B,20200229, x,-1.5"]),
    ]
    assert collect_sorted_rows(read_daily(spark, paths)) == [
        ("2019.csv.gz", '"A', None, "TMAX", None, None, None, "S", "0700"),
        ("2020.csv.gz", "B", date(2020, 2, 29), " x", -1.5, None, None, None, None),
    ]


def test_parses_fixed_width_stations(spark, tmp_path):
    lines = [
        "NZ000000002 -37.0000  174.8000           NORTH POINT",
        "USC00000003  40.0000 -105.0000 1650.5 CO HIGH PLAIN, EAST OF THE RIVERS GSN HCN 00003",
        "",
    ]
    name = "HIGH PLAIN, EAST OF THE RIVERS"
    assert collect_sorted_rows(
        fixed_width.read_stations(spark, write_lines(tmp_path / "list", lines))
    ) == [
        ("NZ000000002", -37.0, 174.8, None, None, "NORTH POINT", None, None, None),
        ("USC00000003", 40.0, -105.0, 1650.5, "CO", name, "GSN", "HCN", "00003"),
        (None,) * 9,
    ]


def test_parses_fixed_width_inventory(spark, tmp_path):
    path = write_lines(
        tmp_path / "list", ["NZM00000001 -41.3000 -174.8000 TMAX 1960 20??"]
    )
    inventory_df = fixed_width.read_inventory(spark, path)
    assert collect_sorted_rows(inventory_df) == [
        ("NZM00000001", -41.3, -174.8, "TMAX", 1960, None)
    ]


@pytest.mark.parametrize("read", [fixed_width.read_countries, fixed_width.read_states])
def test_names_are_truncated_at_position_fifty(spark, tmp_path, read):
    path = write_lines(tmp_path / "list", ["AA " + "é" * 60, "BB Short  "])
    assert collect_sorted_rows(read(spark, path)) == [("AA", "é" * 47), ("BB", "Short")]


def test_csv_export_round_trips_and_non_csv_files_are_ignored(spark, tmp_path):
    rows = [(' a, "b" \\', 1e-9), ("Cô\nte", None), ("name", 0.1 + 0.2), (None, None)]
    path = str(tmp_path / "export")
    df = make_df(spark, rows, "name string, amount double").repartition(3)
    assert collect_sorted_rows(write_csv(df, path)) == rows

    write_lines(tmp_path / "export" / "notes.txt", ["name,amount", "stray,1"])
    inferred_df = read_csv_folder(spark, path)
    assert inferred_df.dtypes == df.dtypes
    assert collect_sorted_rows(inferred_df) == rows


def test_large_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for field, is_splittable in (('"a, ""b"""', True), ('"a\nb"', False)):
        write_lines(
            tmp_path / str(is_splittable) / "part.csv", ["name", *[field] * 1000]
        )
        df = read_csv_folder(session, str(tmp_path / str(is_splittable)), "name string")
        assert (df.count(), df.rdd.getNumPartitions() > 1) == (1000, is_splittable)


def test_only_intermediate_tables_can_be_released(spark, tmp_path):
    df = stash(spark.range(3))
    files = [Location(spark, file) for file in df.inputFiles()]
    release(df)
    assert files and not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        release(write_parquet(spark.range(3), str(tmp_path / "output")))


def test_scratch_scope_releases_own_tables_and_passes_retained_tables_to_parent(spark):
    def check_files_exist(*dfs):
        return [Location(spark, df.inputFiles()[0]).exists() for df in dfs]

    unscoped_df = stash(spark.range(1))
    with scratch_scope():
        with scratch_scope() as retain:
            intermediate_df = stash(unscoped_df)
            result_df = retain(stash(intermediate_df))
        assert check_files_exist(unscoped_df, intermediate_df, result_df) == [
            True,
            False,
            True,
        ]
    assert check_files_exist(unscoped_df, result_df) == [True, False]


def test_csv_reader_rejects_header_that_does_not_match_schema(spark, tmp_path):
    write_lines(tmp_path / "part.csv", ["b,a", "1,2"])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_folder(spark, str(tmp_path), "a int, b int").collect()


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_writers_raise_if_output_exists(spark, tmp_path, write):
    stored_df = write(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark.range(5), str(tmp_path / "out"))
    assert stored_df.count() == 3


def test_intermediate_tables_are_written_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(str(tmp_path) in file for file in stash(session.range(3)).inputFiles())


def test_size_is_measured_before_compression(spark):
    measured = stash_measured(
        spark.range(100).selectExpr("array(repeat('x', 5000)) AS text")
    )
    assert measured.row_count == 100
    assert 500_000 < measured.size_bytes < 510_000


def test_size_measurement_does_not_break_mllib_in_same_session(spark):
    df = spark.range(9).select(
        array_to_vector(array("id")).alias("features"), col("id") % 2
    )
    training_df = stash_measured(df.toDF("features", "label")).table
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 9
    )
