"""Schemas, fixed-width layouts and reference codes for the archive."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Precipitation (tenths of mm), snowfall and snow depth (mm), maximum and minimum temperature
# (tenths of a degree Celsius).
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")

# Flag values that indicate a failed quality check.
QUALITY_FLAGS = ("D", "G", "I", "K", "L", "M", "N", "O", "R", "S", "T", "W", "X", "Z")

# Maps each observing network to the station column that flags membership.
NETWORK_COLUMNS = {"GSN": "gsn_flag", "HCN": "hcn_crn_flag", "CRN": "hcn_crn_flag"}

# Sentinel value for a missing elevation in the station file.
UNKNOWN_ELEVATION = -999.9

# Default country for single-country jobs, as a country code and as a station ID regex.
DEFAULT_COUNTRY = "NZ"
DEFAULT_STATION_PATTERN = "NZ[A-Z][0-9]"

OBSERVATION_KEY = ("station_id", "obs_date", "element")

# obs_date is a string so malformed dates can be reported; obs_time is one to keep leading zeros.
DAILY_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("obs_date", StringType()),
        StructField("element", StringType()),
        StructField("value", DoubleType()),
        StructField("measurement_flag", StringType()),
        StructField("quality_flag", StringType()),
        StructField("source_flag", StringType()),
        StructField("obs_time", StringType()),
    ]
)
DAILY_COLUMNS = tuple(DAILY_SCHEMA.names)

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("is_delete", BooleanType()),
        *DAILY_SCHEMA.fields,
    ]
)

EXTRACT_SCHEMA = StructType([*DAILY_SCHEMA.fields, StructField("year", IntegerType())])
PRECIPITATION_SCHEMA = StructType(
    [
        StructField("country_name", StringType()),
        StructField("year", IntegerType()),
        StructField("avg_prec", DoubleType()),
    ]
)

LINE_SCHEMA = StructType([StructField("line", StringType())])
DELIVERY_LINE_SCHEMA = StructType(
    [StructField("file_name", StringType()), *LINE_SCHEMA.fields]
)
MAP_REGION_SCHEMA = StructType(
    [StructField("region_id", LongType()), StructField("region_name", StringType())]
)


class Field(NamedTuple):
    """A field in a fixed-width record. Character positions are 1-based and inclusive."""

    name: str
    start: int
    end: int
    dtype: str = "string"


STATION_LAYOUT = (
    Field("station_id", 1, 11),
    Field("latitude", 13, 20, "double"),
    Field("longitude", 22, 30, "double"),
    Field("elevation", 32, 37, "double"),
    Field("state_code", 39, 40),
    Field("station_name", 42, 71),
    Field("gsn_flag", 73, 75),
    Field("hcn_crn_flag", 77, 79),
    Field("wmo_id", 81, 85),
)
INVENTORY_LAYOUT = (
    Field("station_id", 1, 11),
    Field("latitude", 13, 20, "double"),
    Field("longitude", 22, 30, "double"),
    Field("element", 32, 35),
    Field("first_year", 37, 40, "int"),
    Field("last_year", 42, 45, "int"),
)
COUNTRY_LAYOUT = (Field("country_code", 1, 2), Field("country_name", 4, 50))
STATE_LAYOUT = (Field("state_code", 1, 2), Field("state_name", 4, 50))
