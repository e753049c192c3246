"""Compare each query with its SQL definition on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from skyledger.catalog import all_queries
from skyledger.definitions import load_sql_definition
from skyledger.operators.series import SEGMENT_ROWS_CONF_KEY
from tests.support import assert_matches_definition

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_sql_definition(query)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since small queries leave most cores idle."""
    # For the edge-case tables, tiny segment and batch sizes split every series and graph into many chunks.
    small_batch_session = spark.newSession()
    small_batch_session.conf.set(SEGMENT_ROWS_CONF_KEY, "2")
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    inputs = {"odd": (small_batch_session, odd_dir), "empty": (spark, empty_dir)}
    with suppress(pytest.skip.Exception):
        inputs["realistic"] = spark, request.getfixturevalue("data_dir")
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(query_name: str, dataset_name: str) -> None:
        session, input_dir = inputs[dataset_name]
        assert_matches_definition(session, QUERIES[query_name], input_dir)

    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, *case)
        for case in selected_cases
        if case[1] in inputs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["realistic", "odd", "empty"])
def test_query_matches_sql_definition(comparisons, name, tables):
    if (name, tables) not in comparisons:
        pytest.skip("TEST_DATA_DIR is not set")
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_sql_definition_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
