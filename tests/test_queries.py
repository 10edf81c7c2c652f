"""Test each built-in query against its reference SQL, where one exists."""

from functools import partial

import pytest

from starloom.catalog import discover_queries, get_query_sql
from starloom.operators.concurrency import run_concurrently
from tests.support import (
    assert_matches_sql,
    recorded_plans,
    settings,
    read_source_records,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dirs, name):
    def check_query(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, data_dir, get_query_sql(QUERIES[name]))

    with recorded_plans(spark) as plans:
        run_concurrently(
            spark, *[partial(check_query, data_dir) for data_dir in data_dirs]
        )
    assert plans and not [
        op for op in UNSCALABLE_OPERATORS for plan in plans if op in plan
    ]
