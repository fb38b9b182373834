"""Builders for small test inputs. All stations, places and observations are synthetic."""

import gzip
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas

TABLE_SCHEMAS = {
    "daily": schemas.DAILY_SCHEMA,
    "daily_history": schemas.DAILY_SCHEMA,
    "daily_lines": schemas.DELIVERY_LINE_SCHEMA,
    "daily_updates": schemas.UPDATE_SCHEMA,
    "station_lines": schemas.LINE_SCHEMA,
    "inventory_lines": schemas.LINE_SCHEMA,
    "country_lines": schemas.LINE_SCHEMA,
    "state_lines": schemas.LINE_SCHEMA,
    "map_regions": schemas.MAP_REGION_SCHEMA,
}

FEED_START = datetime(2020, 12, 1)


def observation(
    station, day, element, value, flag=None, source=None, time=None
) -> tuple:
    obs_date = f"{day:%Y%m%d}" if isinstance(day, date) else day
    float_value = None if value is None else float(value)
    return (station, obs_date, element, float_value, None, flag, source, time)


def series(
    station: str, element: str, start_date: date, values: Iterable
) -> list[tuple]:
    """Build observations for consecutive days, skipping days whose value is None."""
    return [
        observation(station, start_date + timedelta(offset), element, value)
        for offset, value in enumerate(values)
        if value is not None
    ]


def message(
    update_id: int, offset_minutes: float, *args, delete: bool = False, **kwargs
) -> tuple:
    sent_at = FEED_START + timedelta(minutes=offset_minutes)
    return (update_id, sent_at, delete, *observation(*args, **kwargs))


def station_line(
    station,
    latitude,
    longitude,
    elevation=10.0,
    state="",
    name="",
    gsn="",
    network="",
    wmo="",
) -> str:
    def format_number(value, decimals: int) -> str:
        return value if isinstance(value, str) else f"{value:.{decimals}f}"

    return (
        f"{station:11} {format_number(latitude, 4):>8} {format_number(longitude, 4):>9} "
        f"{format_number(elevation, 1):>6} {state:2} {name:30} {gsn:3} {network:3} {wmo:5}"
    )


def inventory_line(station: str, element: str, first_year, last_year) -> str:
    return f"{station:11}  10.0000   20.0000 {element:4} {first_year:>4} {last_year:>4}"


def arrow_table(rows: Sequence, schema: StructType) -> pa.Table:
    records = [
        dict(zip(schema.names, [row] if isinstance(row, str) else row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Sequence, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_daily_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.DAILY_SCHEMA)


def make_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    return make_df(spark, lines, schemas.LINE_SCHEMA)


def write_tables(data_dir: Path, **tables: Sequence) -> str:
    """Write a dataset of Parquet tables and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file, gzipped if its name ends in .gz, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)
