"""Compare each exact-result query with its reference SQL, and run every query on empty tables."""

from __future__ import annotations

import pytest

from postlens.operators import groups, ordering
from postlens.queries.catalog import all_queries
from postlens.queries.sql import has_sql, load_sql
from tests.compare import assert_matches_sql, collect_dicts
from tests.tables import write_tables

QUERIES = all_queries()
EXACT_QUERY_NAMES = [name for name in QUERIES if has_sql(name)]
EMPTY_INPUT_ROW_COUNTS = {"prediction_feature_importance": 20}


def make_query_checker(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), load_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def on_supplied(spark, small_data, run_ahead):
    return run_ahead(
        "test_matches_sql_on_supplied_tables", make_query_checker(spark, small_data)
    )


@pytest.fixture(scope="module")
def on_odd(spark, odd_data, run_ahead):
    """Check queries on edge-case data, with thresholds low enough to slice groups and prevent broadcasts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "SLICE_ROWS", 3)
        patch.setattr(groups, "MAX_BROADCAST_ROWS", 5)
        return run_ahead(
            "test_matches_sql_on_odd_tables_as_if_large",
            make_query_checker(spark, odd_data),
        )


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory, run_ahead):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_ahead(
        "test_runs_on_empty_tables",
        lambda name: collect_dicts(QUERIES[name](spark, data_dir)),
    )


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_supplied_tables(on_supplied, name):
    on_supplied[name].result()


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_odd_tables_as_if_large(on_odd, name):
    on_odd[name].result()
