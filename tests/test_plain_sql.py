"""Tests that every query with an exactly defined result matches its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from unittest.mock import patch

import pytest

from tests.support import as_if_huge, assert_matches_reference_sql, get_physical_plan
from twinledger.catalog import QUERIES
from twinledger.plans.plain_sql import get_plain_sql

QUERIES_WITH_SQL = {
    name: query for name, query in QUERIES.items() if get_plain_sql(query)
}


def assert_scalable(df):
    assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(df))


def checking_every_plan(spark):
    """Patch checkpoint, collect, count and write so intermediate physical plans are checked too."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df):
            assert_scalable(df)
            return action(df)

        return wrapper

    actions = {
        name: with_plan_check(getattr(df_class, name))
        for name in ("checkpoint", "collect", "count")
    }
    return patch.multiple(
        df_class, write=property(with_plan_check(df_class.write.fget)), **actions
    )


def compare(spark, query, data_dir):
    assert_matches_reference_sql(query(spark, data_dir), query, data_dir)


@pytest.fixture(scope="module", params=["typical", "awkward", "awkward-huge", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset and return their futures by query name.

    They run concurrently because a single comparison leaves cores idle.
    """
    dataset, _, scale_mode = request.param.partition("-")
    data_dir = request.getfixturevalue(f"{dataset}_dir")
    tests = [test for test in request.session.items if test.module is request.module]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    scale_context = as_if_huge(spark) if scale_mode else nullcontext()
    with scale_context, checking_every_plan(spark), ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(compare, spark, QUERIES_WITH_SQL[name], data_dir)
            for name in names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
