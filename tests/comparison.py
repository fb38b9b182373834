"""Helpers for comparing Spark results with expected rows and DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            assert not pc.any(pc.is_nan(actual_col)).as_py(), f"NaN in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-6, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            diff_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            assert (
                actual.slice(diff_index, 1).to_pylist()
                == expected.slice(diff_index, 1).to_pylist()
            )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        pc.round(column, 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + float_cols)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls last, selecting only `columns` if given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
