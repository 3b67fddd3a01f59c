"""Compare catalog queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from sharechatter.plans import scoring_sql
from sharechatter.plans.catalog import QUERIES
from tests.support import SQL_STATEMENTS, assert_same_rows, run_reference_sql


class Run(NamedTuple):
    data_dir: str
    has_rows: bool
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def run(spark, request):
    """Run the selected queries concurrently, as queries this small leave most cores idle when run serially."""
    data_dir = request.getfixturevalue(request.param)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def execute_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(execute_query, name)
            for name in dict.fromkeys(query_names)
        }
        yield Run(data_dir, request.param != "empty_dir", futures)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(run, name):
    expected = run_reference_sql(run.data_dir, SQL_STATEMENTS[name])
    assert expected.num_rows > 0 or not run.has_rows
    assert_same_rows(run.results[name].result(), expected)


@pytest.mark.parametrize("name", ["score_with_function"])
def test_replayed_scorer_matches_recorded_responses(run, name):
    actual = run.results[name].result()
    assert actual["called_at"].null_count == 0
    assert_same_rows(
        actual.drop_columns("called_at"),
        run_reference_sql(run.data_dir, scoring_sql.RECORDED_ANSWERS),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_query_without_reference_sql_is_empty_iff_input_is_empty(run, name):
    assert (run.results[name].result().num_rows > 0) == run.has_rows
