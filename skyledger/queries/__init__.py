"""Predefined queries. Each takes a SparkSession and a `Dataset` folder and returns a DataFrame.

Queries that write output accept an `output_dir`. If it is omitted, they write to a scratch folder
scoped to the session.

Queries that can be expressed in plain SQL have a reference implementation named `<NAME>_SQL`. It is
unoptimized DuckDB SQL that the tests use to verify the query's results.
"""
