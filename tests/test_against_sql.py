"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from arpent.registry import QUERIES
from tests.support import assert_matches_sql, connect_duckdb


def expected_sql(query_name):
    module_name = QUERIES[query_name].__module__.replace(".queries", ".expected_sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if expected_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), connect_duckdb(data_dir), expected_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data_with_large_scale_plans(
    spark, odd_dir, at_scale, name
):
    assert (
        len(connect_duckdb(odd_dir).sql(expected_sql(name))) > 0
    ), "the odd data should give rows"
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), connect_duckdb(odd_dir), expected_sql(name)
    )
