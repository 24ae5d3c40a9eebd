"""Tests that each query with a reference SQL statement matches that statement's result in DuckDB."""

import pytest

from grantloom.cli import get_named_queries
from grantloom.plans.sql import build_statement, load_statements
from tests.comparing import assert_same


@pytest.mark.parametrize("name", load_statements())
def test_query_matches_reference_sql(name, spark, data_dir, db):
    result_df = get_named_queries()[name](spark, data_dir)
    expected = db.sql(build_statement(name))
    assert result_df.columns == expected.columns
    assert_same(result_df, expected)
