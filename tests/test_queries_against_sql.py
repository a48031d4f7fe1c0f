"""Check that each named query with reference SQL returns the same rows as DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clicksieve.queries.catalog import get_named_queries
from clicksieve.storage.scratch import scratch_scope
from tests.compare import assert_same_rows, collect_rows, run_sql

QUERIES = get_named_queries()
# These also run on the tables with nulls, duplicate rows and duplicate keys.
CORE_QUERIES = (
    "ingest_search_logs",
    "detect_bots_end_to_end",
    "explain_user_verdicts",
    "report_focused_groups",
    "report_correlated_groups",
)


def get_sql_statement(name: str) -> str | None:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


CASES = [(name, None) for name in QUERIES if get_sql_statement(name)] + [
    (name, "odd") for name in CORE_QUERIES
]


def resolve_data_dir(data_dir: str, dataset: str | None) -> str:
    return str(Path(data_dir).with_name(dataset)) if dataset else data_dir


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since Spark planning time dominates small queries."""

    def run_query(name, tables):
        with scratch_scope(spark):
            return collect_rows(
                QUERIES[name](spark, resolve_data_dir(data_dir, tables))
            )

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(results, data_dir, name, tables):
    if tables and not Path(resolve_data_dir(data_dir, tables)).exists():
        pytest.skip(f"there are no {tables} tables")
    expected = run_sql(get_sql_statement(name), resolve_data_dir(data_dir, tables))
    assert expected
    assert_same_rows(results[name, tables].result(), expected)
