"""Tests that each query with a reference SQL statement matches that statement's result in DuckDB."""

import inspect
import re

import pytest

from panelmart.plans.registry import QUERIES
from panelmart.scratch import materialize, save_result
from tests.support import assert_same_rows, capture_explain_output, run_sql

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Physical operators for joins without a join key and for row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, stored_plans, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual_df = QUERIES[name](spark, data_dir)
    assert not UNSCALABLE_OPERATORS.search(
        "".join([*stored_plans, capture_explain_output(actual_df)])
    )
    assert_same_rows(actual_df.toArrow(), run_sql(STATEMENTS[name], data_dir))


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, stored_plans, name
):
    actual_df = QUERIES[name](spark, empty_dir)
    assert not UNSCALABLE_OPERATORS.search(
        "".join([*stored_plans, capture_explain_output(actual_df)])
    )
    assert actual_df.collect() == []


def test_unscalable_operators_are_detected_upstream_of_checkpoint_and_write(
    spark, stored_plans
):
    cross_join_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    assert not UNSCALABLE_OPERATORS.search(
        capture_explain_output(materialize(cross_join_df))
        + capture_explain_output(save_result(cross_join_df, "pairs"))
    )
    assert [bool(UNSCALABLE_OPERATORS.search(plan)) for plan in stored_plans] == [
        True,
        True,
    ]
