"""Test that every query with a SQL equivalent returns the same result as its reference SQL."""

import pytest

from eventworks.plans import catalogue, sql
from tests.support import assert_same_rows, collect_rows, run_sql

parametrize_sql_queries = pytest.mark.parametrize("name", sql.list_sql_queries())


def assert_matches_sql(spark, data_dir, name):
    actual = catalogue()[name](spark, data_dir)
    expected = run_sql(data_dir, sql.load_sql(name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))


@parametrize_sql_queries
def test_matches_sql_on_recorded_tables(spark, recorded, name):
    assert_matches_sql(spark, recorded, name)


@parametrize_sql_queries
@pytest.mark.usefixtures("as_if_huge")
def test_matches_sql_on_edge_case_tables_with_large_scale_config(spark, awkward, name):
    assert_matches_sql(spark, awkward, name)


@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(spark, empty, name)
