"""Verify that each query with a reference SQL statement returns the same results as that SQL."""

from __future__ import annotations

from functools import partial
from inspect import getmodule

import pytest

from cohortscore.queries import catalog
from tests.background import started
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in catalog().items()
    if (statement := getattr(getmodule(query), f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _check_query(session, folder: str, name: str) -> None:
    query, statement = QUERIES_WITH_SQL[name]
    result_df = query(session, folder)
    assert_matches_sql(result_df, statement, folder)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked(spark, spread_out, data_dir, awkward_dir, empty_dir):
    scenarios = {
        "standard": (spark, data_dir),
        "awkward": (spread_out, awkward_dir),
        "empty": (spark, empty_dir),
    }
    checks = {
        (tables, name): partial(_check_query, *scenarios[tables], name)
        for tables in scenarios
        for name in QUERIES_WITH_SQL
    }
    with started(checks) as get_result:
        yield get_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["standard", "awkward", "empty"])
def test_query_matches_reference_sql(checked, tables, name):
    if (tables, name) == ("empty", "build_training_cohort"):
        # An empty payment log cannot cover the target window, so the job must raise an error.
        with pytest.raises(ValueError, match="past the end of the payment log"):
            checked((tables, name))
    else:
        checked((tables, name))
