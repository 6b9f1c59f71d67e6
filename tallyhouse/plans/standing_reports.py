"""Publish all standing reports as views and compute control totals to monitor them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bank import fraud, reports
from tallyhouse.plans.workforce import departments, extracts, pay, projects
from tallyhouse.session import run_concurrently
from tallyhouse.sources.views import define_views
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import View

# The column that is summed as each report's control total.
CONTROL_COLUMNS = {
    "employee_details": "salary",
    "high_earners": "salary",
    "audience_extracts": "salary",
    "dept_statistics": "employee_count",
    "project_overview": "team_size",
    "high_budget_projects": "budget",
    "dept_dashboard": "total_project_budget",
    "customer_balance_summary": "daily_limit_util_pct",
    "daily_transaction_report": "total_volume_kzt",
    "suspicious_activity": "amount_kzt",
}


def publish(warehouse: Warehouse, as_of: datetime) -> None:
    """Register each standing report as a named view without evaluating it."""
    projects.add_creation_date(warehouse, as_of)
    views = {
        "employee_details": View.of(extracts.banded_employees),
        "high_earners": View.of(pay.top_paid),
        "audience_extracts": View.of(extracts.both_extracts),
        "dept_statistics": View.of(departments.pay_ranges),
        "project_overview": View.of(projects.project_teams),
        "high_budget_projects": View.of(projects.needed_approvals),
        "dept_dashboard": View.of(departments.dashboard_figures),
        "customer_balance_summary": View.of(reports.ranked_balances, as_of=as_of),
        "daily_transaction_report": View.of(reports.daily_volumes),
        "suspicious_activity": View.of(fraud.fraud_flags),
    }
    define_views(warehouse, views | extracts.extract_views())


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Read each ``report`` by name and return its current ``row_count`` and ``total``."""

    def compute_totals(report: str) -> DataFrame:
        aggregates = count("*").alias("row_count"), total(
            CONTROL_COLUMNS[report]
        ).alias("total")
        return warehouse.read(report).select(lit(report).alias("report"), *aggregates)

    return union_all(
        run_concurrently(warehouse.spark, compute_totals, CONTROL_COLUMNS).values()
    )
