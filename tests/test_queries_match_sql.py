"""Check that each query with a SQL equivalent returns the same result as its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from draftlens.catalog import discover_queries
from draftlens.sqltext import has_sql
from tests.compare import assert_matches_sql, physical_plan

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


def compare(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython", physical_plan(result_df))
    assert_matches_sql(result_df, name, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single small query uses only a few cores."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["folder"]): pool.submit(
                compare, spark, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected
        }


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_accepts_empty_tables(spark, empty, name):
    fixed_row_counts = {
        "export_model": 112,
        "approx_draft_diversity": 1,
        "objective_win_weights": 6,
    }
    assert len(QUERIES[name](spark, empty).collect()) == fixed_row_counts.get(name, 0)
