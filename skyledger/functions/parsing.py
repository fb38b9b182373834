"""Parse strings into typed values. Malformed input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring, trim, when

# Stricter than a cast, which also accepts exponents, "NaN" and surrounding whitespace.
NUMBER_PATTERNS = {
    "double": r"^[+-]?[0-9]+(\.[0-9]+)?\z",
    "int": r"^[+-]?[0-9]+\z",
}


def parse_typed_value(text: Column, dtype: str) -> Column:
    """Parse `text` as a "string", "double" or "int"; null if it is empty or malformed."""
    if dtype == "string":
        return nullif(text, lit(""))
    return when(text.rlike(NUMBER_PATTERNS[dtype]), text.try_cast(dtype))


def fixed_width_field(
    line: Column, start: int, end: int, dtype: str = "string"
) -> Column:
    """Trim and parse characters `start` to `end` of a line; null if blank or past the line end."""
    return parse_typed_value(trim(substring(line, start, end - start + 1)), dtype)
