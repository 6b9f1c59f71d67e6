"""Check query plan properties that must hold regardless of table size."""

import re

import pytest

from tallyhouse.catalog import jobs
from tests.support.plans import explain_plan, settings


@pytest.fixture
def plan(spark, sample_source):
    return lambda job: explain_plan(jobs()[job](spark, sample_source), "formatted")


def test_daily_report_prunes_columns_and_pushes_down_status_filter(plan):
    plan_text = plan("daily_transaction_report")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == [
        "amount_kzt",
        "type",
        "status",
        "created_at",
    ]
    assert "EqualTo(status,completed)" in plan_text


def test_account_turnover_pushes_down_date_filter(plan):
    assert "GreaterThanOrEqual(created_at," in plan("account_turnover")


def test_latest_transactions_applies_window_limit_before_shuffle(plan):
    assert "row_number(), 5, Partial" in plan("latest_transactions")


def test_revaluation_does_not_shuffle_transactions(spark, sample_source):
    revalued_df = jobs()["revalue_transactions"](spark, sample_source)
    assert "Exchange hashpartitioning" not in explain_plan(revalued_df)


@pytest.mark.parametrize(
    "job",
    [
        "delete_unstaffed_departments",
        "department_month_grid",
        "department_roster",
        "earners_above_any_sales",
        "own_account_routes",
        "revalue_transactions",
        "suspicious_activity",
    ],
)
def test_joins_do_not_require_broadcast_cartesian_product_or_python_udf(
    spark, plan, job
):
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        assert not re.findall("Broadcast|Cartesian|EvalPython", plan(job))
