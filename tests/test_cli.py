"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from skyledger.cli import main
from skyledger.queries.catalog import catalog
from skyledger.sources.folders import read_csv_folder
from tests.comparison import collect_sorted_rows


def test_list_shows_parameters_and_descriptions(capsys):
    main(["list"])
    assert "reporting_gaps(min_days)\n    Every outage" in capsys.readouterr().out


def test_readme_describes_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in catalog() if f"| `{name}` |" not in readme] == []


def test_query_accepts_parameters_and_saves_result(spark, published_dir, tmp_path):
    output_path = str(tmp_path / "result")
    query_args = ["query", "daily_head_sample", published_dir, "year=2019", "n=1"]
    main([*query_args, "--save", output_path, "--format=csv"])
    assert collect_sorted_rows(
        read_csv_folder(spark, output_path), "obs_date", "element"
    ) == [(20190101, "PRCP")]


def test_unknown_parameter_is_reported_in_error(published_dir):
    with pytest.raises(SystemExit, match="no parameter colour"):
        main(["query", "heat_waves", published_dir, "colour=red"])


@pytest.mark.usefixtures("spark")
def test_analyse_reports_its_outputs(published_dir, tmp_path, capsys):
    main(["analyse", published_dir, str(tmp_path), "--country", "US"])
    assert "|country_station_distances|1|" in capsys.readouterr().out.replace(" ", "")


def test_query_that_writes_tables_requires_output_dir(published_dir):
    with pytest.raises(SystemExit, match="output_dir=FOLDER"):
        main(["query", "archive_to_year_table", published_dir])


@pytest.mark.usefixtures("spark")
def test_scale_parameter_converts_temperatures_to_degrees(published_dir, capsys):
    main(["query", "yearly_temperature_trend", published_dir, "scale=0.1"])
    assert "|2020|21.5|12.0|" in capsys.readouterr().out.replace(" ", "")
