"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from importlib import resources

import pytest

from cliptrail.cli import discover_queries
from cliptrail.queries import load_equivalent_sql
from tests.helpers import assert_matches_sql

SQL_QUERY_NAMES = sorted(
    entry.name.removesuffix(".sql")
    for entry in resources.files("cliptrail.queries").joinpath("sql").iterdir()
    if entry.is_file()
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), load_equivalent_sql(name), data_dir
    )
