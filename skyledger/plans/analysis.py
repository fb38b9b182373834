"""End-to-end analysis pipeline, from the published source files to all outputs."""

from functools import cache, partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators.frames import table_row_counts
from skyledger.plans import exports
from skyledger.schemas import (
    DEFAULT_COUNTRY,
    DEFAULT_STATION_PATTERN,
    TEMPERATURE_ELEMENTS,
)
from skyledger.session import run_concurrently
from skyledger.sources.dataset import Dataset
from skyledger.sources.filesystem import Location
from skyledger.sources.folders import is_finished, read_csv_folder, write_parquet
from skyledger.sources.scratch import scratch_path

INPUTS = (
    "daily",
    "station_lines",
    "inventory_lines",
    "country_lines",
    "state_lines",
    "map_regions",
)

_PROFILES = "station_profile_build"
_PRECIPITATION = "country_yearly_precipitation"
_EXTRACT = "temperature_extract"
_MAP = "rainfall_map_classes"
_ARCHIVE_OUTPUTS = (_PRECIPITATION, _EXTRACT)


def run_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    country: str = DEFAULT_COUNTRY,
    pattern: str = DEFAULT_STATION_PATTERN,
) -> DataFrame:
    """Write each output to its own folder and return the row count of each.

    Rerunning after an interruption skips completed outputs. Partially written outputs are moved to
    `_unfinished` and rebuilt.
    """
    dataset = Dataset(spark, input_dir)
    folder = Location(spark, str(output_dir))
    dataset.require(*INPUTS)
    _record_or_check_parameters(folder, {"country": country, "pattern": pattern})

    jobs = {
        _PRECIPITATION: exports.export_country_precipitation,
        _EXTRACT: partial(exports.export_temperature_extract, pattern=pattern),
        _PROFILES: exports.store_station_profiles,
        "country_station_counts": exports.export_country_station_counts,
        "state_station_counts": exports.export_state_station_counts,
        "country_station_distances": partial(
            exports.export_station_distances, country=country
        ),
        _MAP: partial(
            exports.export_rainfall_map, means_path=(folder / _PRECIPITATION).path
        ),
    }

    use_shared_scan = not any(is_finished(folder / name) for name in _ARCHIVE_OUTPUTS)
    staging_dir = Location(spark, scratch_path(spark))
    staging_lock = Lock()

    @cache
    def stage_dataset() -> Dataset:
        write_parquet(
            _filter_precipitation_and_extract(dataset.daily(), pattern),
            staging_dir.path,
        )
        return Dataset(spark, input_dir, {"daily": staging_dir.path})

    def run_job(name: str) -> DataFrame:
        if is_finished(folder / name):
            return _read_output(folder, name)
        _move_unfinished_output(folder, name)
        source = dataset
        if use_shared_scan and name in _ARCHIVE_OUTPUTS:
            with staging_lock:
                source = stage_dataset()
        return jobs[name](source, (folder / name).path)

    # Gzip files aren't splittable, so running the jobs sequentially would leave most cores idle.
    outputs = run_concurrently(spark, run_job, [name for name in jobs if name != _MAP])
    staging_dir.remove()
    return table_row_counts({**outputs, _MAP: run_job(_MAP)}, "output_name")


def _filter_precipitation_and_extract(daily: DataFrame, pattern: str) -> DataFrame:
    """Filter to the rows either archive output needs, so the archive is decompressed only once."""
    in_extract = col("element").isin(*TEMPERATURE_ELEMENTS) & col("station_id").rlike(
        pattern
    )
    return daily.filter((col("element") == "PRCP") | in_extract)


def _record_or_check_parameters(folder: Location, parameters: dict[str, str]) -> None:
    """Refuse to finish a run that was started with other parameters."""
    parameters_file = folder / "_parameters.json"
    if not parameters_file.exists():
        parameters_file.create_json(parameters)
    elif (saved_parameters := parameters_file.read_json()) != parameters:
        raise ValueError(
            f"{folder.path} holds a run with other parameters: {saved_parameters}"
        )


def _move_unfinished_output(folder: Location, name: str) -> None:
    if (folder / name).exists():
        (folder / "_unfinished").make_folder()
        (folder / name).rename(folder / "_unfinished" / f"{name}-{uuid4().hex}")


def _read_output(folder: Location, name: str) -> DataFrame:
    spark, path = folder.spark, (folder / name).path
    if name == _PROFILES:
        return spark.read.parquet(path)
    return read_csv_folder(spark, path, infer_types=False)
