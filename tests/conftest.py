import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.operators.joins import BROADCAST_LIMIT_SETTING
from skyledger.schemas import DAILY_SCHEMA, MAP_REGION_SCHEMA
from skyledger.session import TASK_INPUT_SETTING, local_session
from tests import awkward, inputs

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(8)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """A session that forces the large-table code paths, in a time zone with a :45 UTC offset."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture
def small_tasks(spark):
    """A session with a target input size of only a few kilobytes of observations per task."""
    session = spark.newSession()
    session.conf.set(TASK_INPUT_SETTING, "8000")
    return session


@pytest.fixture(scope="session")
def divisible_dir(tmp_path_factory) -> str:
    """An archive of 6,000 observations from one year, in a single file with many row groups."""
    data_dir = tmp_path_factory.mktemp("divisible")
    inputs.write_tables(data_dir, country_lines=["NZ New Zealand"])
    rows = [
        row
        for n in range(10)
        for element in ("TMAX", "TMIN", "PRCP")
        for row in inputs.series(
            f"NZM{n:08d}", element, date(2020, 1, 1), range(n, n + 200)
        )
    ]
    daily = inputs.arrow_table(rows, DAILY_SCHEMA)
    pq.write_table(daily, data_dir / "daily.parquet", row_group_size=50)
    return str(data_dir)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list]:
    return awkward.generate_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return inputs.write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return inputs.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def published_dir(tmp_path_factory) -> str:
    """A tiny dataset of gzipped yearly CSV files and fixed-width metadata files."""
    data_dir = tmp_path_factory.mktemp("published")
    files = {
        "daily/2019.csv.gz": [
            "NZM00000001,20190101,TMAX,180,,,S,",
            "NZM00000001,20190101,PRCP,4,,,S,",
        ],
        "daily/2020.csv.gz": [
            "NZM00000001,20200101,TMAX,215,,,S,",
            "NZM00000001,20200101,TMIN,120,,I,S,0700",
            "USC00000003,20200229,PRCP,0,T,,7,0700",
        ],
        "daily/undated.csv.gz": ["USC00000003,unknown,PRCP,9,,,7,"],
        "stations": [
            inputs.station_line("NZM00000001", -41.3, 174.8),
            inputs.station_line("NZM00000002", -37, 174.8),
            inputs.station_line("NZM00000009", "", ""),
            inputs.station_line("USC00000003", 40, -105, state="CO"),
        ],
        "inventory": [
            inputs.inventory_line("NZM00000001", "TMIN", 1960, 2020),
            inputs.inventory_line("NZM00000001", "TMAX", 1960, 2020),
        ],
        "countries": ["NZ New Zealand", "US United States", 'ZZ Île "Z", North'],
        "states": ["CO COLORADO"],
    }
    for name, lines in files.items():
        inputs.write_lines(data_dir / name, lines)
    regions = inputs.arrow_table(
        [(1, "new zealand"), (2, "Nowhere")], MAP_REGION_SCHEMA
    )
    pq.write_table(regions, data_dir / "map_regions.parquet")
    return str(data_dir)
