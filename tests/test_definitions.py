"""Check that every query with a plain SQL equivalent matches that SQL's rows, columns and types."""

from functools import partial

import pytest

from oddsguard.plans.definitions import has_plain_sql, build_standalone_sql
from oddsguard.plans.directory import discover_queries
from oddsguard.sources.workspace import run_concurrently
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", list(filter(has_plain_sql, QUERIES)))
def test_query_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, name, sample_dir, odd_dir, empty_dir
):
    def assert_query_matches(data_dir: str) -> None:
        try:
            assert_matches_sql(
                QUERIES[name](spark, data_dir), build_standalone_sql(name), data_dir
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark,
        [
            partial(assert_query_matches, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        ],
    )
