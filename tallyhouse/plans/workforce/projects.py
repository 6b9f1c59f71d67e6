"""Reports on projects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tallyhouse.functions.dates import DEFAULT_AS_OF, timestamp_lit
from tallyhouse.functions.text import fill_template
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.mutations import add_column
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.workforce.departments import HOURS_TYPE, with_staff_totals
from tallyhouse.sources.views import define_report, publish_view, refresh_report
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Replace

# Placeholders: project name, budget and status.
LABEL_TEMPLATE = "Project: %s - Budget: $%s - Status: %s"
HIGH_BUDGET_THRESHOLD = 75_000


def project_labels(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return project labels and budget categories, numbered by ascending budget, nulls first."""
    projects = Warehouse(spark, source, store).read("projects")
    budget = col("budget")
    category = (
        when(budget > 150_000, "Large")
        .when(budget >= 100_000, "Medium")
        .otherwise("Small")
    )
    label = fill_template(LABEL_TEMPLATE, "project_name", "budget", "status")
    return number_rows(projects, ["budget", "project_id"], "position").select(
        "project_id",
        category.alias("budget_category"),
        label.alias("project_info"),
        "position",
    )


def project_hours(
    spark: SparkSession, source: str, store: str | None = None, above: int = 150
) -> DataFrame:
    """Return total hours and distinct employee counts for projects above the hours threshold.

    Projects with the same name are aggregated into one row.
    """
    warehouse = Warehouse(spark, source, store)
    return (
        warehouse.read("assignments")
        .join(warehouse.read("projects"), "project_id")
        .groupBy("project_name")
        .agg(
            F.sum("hours_worked").cast(HOURS_TYPE).alias("total_hours"),
            count_distinct("employee_id").alias("num_employees"),
        )
        .filter(col("total_hours") > above)
    )


def project_overview(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish a view of projects with their department and its headcount.

    Projects with the same name, budget, department name and location are grouped into one row with
    their headcounts summed. Projects without a staffed department are excluded.
    """
    return publish_view(
        Warehouse(spark, source, store), "project_overview", project_teams
    )


def project_teams(house: Warehouse) -> DataFrame:
    return (
        _staffed_projects(house)
        .groupBy("project_name", "budget", "dept_name", "location")
        .agg(F.sum("headcount").alias("team_size"))
    )


def refresh_project_stats(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Refresh and return the materialized report of projects and department headcounts.

    The report is registered first, so until a refresh succeeds readers get a clear error rather
    than an empty table.
    """
    warehouse = Warehouse(spark, source, store)
    statistics = (
        _staffed_projects(warehouse)
        .groupBy("project_name", "budget", "dept_name")
        .agg(F.sum("headcount").alias("count_employees"))
    )
    define_report(warehouse, "project_stats", statistics)
    return refresh_report(warehouse, "project_stats", statistics)


def high_budget_projects(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    above: int = HIGH_BUDGET_THRESHOLD,
) -> DataFrame:
    """Publish a view of high-budget projects with their required approval level.

    The first run also adds ``created_date`` to the projects table, backfilled with ``as_of``.
    """
    warehouse = Warehouse(spark, source, store)
    add_creation_date(warehouse, as_of)
    return publish_view(
        warehouse, "high_budget_projects", needed_approvals, above=above
    )


def add_creation_date(house: Warehouse, as_of: datetime) -> None:
    projects = house.read("projects")
    if "created_date" not in projects.columns:
        backfilled = add_column(
            projects, "created_date", "timestamp", timestamp_lit(as_of)
        )
        house.publish({"projects": Replace(backfilled)})


def needed_approvals(house: Warehouse, above: int = HIGH_BUDGET_THRESHOLD) -> DataFrame:
    budget = col("budget")
    approval_status = (
        when(budget > 150_000, "critical review required")
        .when(budget > 100_000, "management approval needed")
        .otherwise("standard process")
    )
    return (
        house.read("projects")
        .filter(budget > above)
        .join(house.read("departments").select("dept_id", "dept_name"), "dept_id")
        .select("project_id", "project_name", "budget", "dept_name", "created_date")
        .withColumn("approval_status", approval_status)
    )


def _staffed_projects(house: Warehouse) -> DataFrame:
    staffed_departments = with_staff_totals(house).filter("headcount > 0")
    headcounts = staffed_departments.select(
        "dept_id", "dept_name", "location", "headcount"
    )
    return lookup_join(house.read("projects"), headcounts, "dept_id", "inner")
