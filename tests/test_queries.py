"""Compare each query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries.catalog import catalog
from tests.comparison import assert_same_table, run_sql

QUERIES = catalog()

# Session and dataset fixture names for each test case.
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark_without_broadcasts", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def check(name, spark, data_dir) -> int:
    query = QUERIES[name]
    result_df = query.run(spark, data_dir)
    if not query.sql:
        return result_df.toArrow().num_rows
    expected = run_sql(query.sql, data_dir)
    assert_same_table(result_df, expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def outcomes(request):
    """Yield futures for the selected checks, run concurrently as one alone leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    param_sets = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["case"]): pool.submit(
            check, params["name"], *map(request.getfixturevalue, CASES[params["case"]])
        )
        for params in param_sets
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name, case):
    row_count = outcomes[name, case].result()
    assert row_count > 0 or case == "empty"
