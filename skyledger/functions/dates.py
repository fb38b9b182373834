"""Column expressions for observation dates, which the archive stores as yyyyMMdd strings.

These expressions run on every row of the archive. Casting to an integer is much cheaper than regex
matching or date parsing, so common cases take an arithmetic fast path and only the rest fall back
to general parsing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    dayofyear,
    last_day,
    lit,
    make_date,
    octet_length,
    when,
)


def _cast_to_string(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("string")


def _is_eight_digit_number(text: Column) -> Column:
    # An eight-byte string can only reach this value if it has no sign, whitespace or leading zero.
    return (octet_length(text) == 8) & (text.try_cast("int") >= 10_000_000)


def parse_obs_date(column: Column | str = "obs_date") -> Column:
    """Parse a yyyyMMdd string or number; null unless it is a valid date of exactly eight digits."""
    text = _cast_to_string(column)
    number = text.try_cast("int")
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    use_fast_path = (
        _is_eight_digit_number(text) & month.between(1, 12) & day.between(1, 28)
    )
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(use_fast_path, make_date(year, month, day)).when(
        text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_date.try_cast("date")
    )


def obs_year(column: Column | str = "obs_date") -> Column:
    """Extract the leading four-digit year, or null if absent. The rest is not validated."""
    text = _cast_to_string(column)
    return when(
        _is_eight_digit_number(text), (text.try_cast("int") / 10_000).cast("int")
    ).when(text.rlike("^[0-9]{4}"), text.substr(1, 4).try_cast("int"))


def days_in_month(year: Column, month: Column) -> Column:
    """Return the number of days in the month (28 to 31)."""
    return dayofmonth(last_day(make_date(year, month, lit(1))))


def days_in_year(year: Column) -> Column:
    """Return the number of days in the year (365 or 366)."""
    return dayofyear(make_date(year, lit(12), lit(31)))
