"""End-to-end tests for every named query, against its reference SQL and on empty tables."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from fleetwake import sql_specs
from fleetwake.catalog import named_queries
from tests.support.compare import assert_same_rows, run_reference_sql

CATALOGUE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
QUERIES = named_queries()
QUERIES_WITH_SQL_SPEC = [name for name in QUERIES if sql_specs.has_statement(name)]
QUERIES_WITHOUT_SQL_SPEC = [
    name for name in QUERIES if name not in QUERIES_WITH_SQL_SPEC
]
# These datasets contain no signal dead zones; test_discovery.py injects one.
QUERIES_ALLOWING_EMPTY_RESULTS = {"signal_dead_zones"}


@pytest.fixture(scope="module")
def result_of(spark, request) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a result lookup for the selected queries, run concurrently as small jobs mostly wait."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_reference_sql(result_of, request, name, tables):
    expected = run_reference_sql(name, request.getfixturevalue(tables))
    assert expected.num_rows > 0 or name in QUERIES_ALLOWING_EMPTY_RESULTS
    assert_same_rows(result_of(name, tables), expected)


@pytest.mark.parametrize("tables", ["awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL_SPEC)
def test_query_without_sql_spec_returns_rows_on_edge_case_data(result_of, name, tables):
    assert result_of(name, tables).num_rows > 0


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_returns_no_rows_with_documented_columns(
    result_of, name, tables
):
    result = result_of(name, tables)
    [section] = re.findall(rf"### {name}\n.*?\* Columns:([^*#]+)", CATALOGUE, re.DOTALL)
    assert result.num_rows == 0
    assert result.column_names == re.findall(r"`(\w+)`", section)
