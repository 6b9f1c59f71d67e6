"""Employee directory and cohort reports."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    lit,
    substring,
    upper,
)

from tallyhouse.functions.dates import (
    DEFAULT_AS_OF,
    to_business_date,
    is_in_year,
    full_years_between,
)
from tallyhouse.functions.money import MONEY, round_to_cents
from tallyhouse.functions.text import full_name, explode_condition_labels
from tallyhouse.operators.joins import flag_matches
from tallyhouse.plans.workforce.tables import IT_DEPT_ID
from tallyhouse.sources.warehouse import Warehouse

RECENT_SINCE = date(2020, 1, 1)
HIGH_SALARY_THRESHOLD = 65_000


def employee_directory(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return all employees in the staff handbook format, with derived pay and tenure columns.

    ``salary`` is treated as monthly for ``annual_salary`` and as annual for ``monthly_salary``.
    """
    salary = col("salary")
    return (
        Warehouse(spark, source, store)
        .read_declared("employees")
        .select(
            "emp_id",
            full_name().alias("full_name"),
            upper(full_name()).alias("upper_name"),
            length("last_name").alias("last_name_length"),
            coalesce("email", lit("No email provided")).alias("email"),
            substring("email", 1, 3).alias("email_prefix"),
            (salary * 12).cast(MONEY).alias("annual_salary"),
            round_to_cents(salary / 12, MONEY).alias("monthly_salary"),
            (salary * lit(Decimal("0.1"))).cast("decimal(18,4)").alias("raise_amount"),
            full_years_between(col("hire_date"), lit(to_business_date(as_of))).alias(
                "years_with_company"
            ),
        )
    )


def employee_screens(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return one row for each employee and saved HR filter they match.

    All filters are evaluated in a single scan.
    """
    salary = col("salary")
    last_name = col("last_name")
    filters = {
        "recent_hire": col("hire_date") > RECENT_SINCE,
        "hired_2020": is_in_year("hire_date", 2020),
        "mid_salary": salary.between(60_000, 70_000),
        "name_s_or_j": last_name.like("S%") | last_name.like("J%"),
        "managed_it": isnotnull("manager_id") & (col("department") == "IT"),
        "dept_101_above_52000": (col("dept_id") == IT_DEPT_ID) & (salary > 52_000),
    }
    employees = Warehouse(spark, source, store).read_declared("employees")
    labeled = employees.select(
        explode_condition_labels(filters).alias("screen"), "emp_id"
    )
    return labeled.filter("screen IS NOT NULL")


def employee_cohorts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Assign employees to the cohorts used for pay and staffing decisions.

    Cohorts are unions, intersections and differences of subsets of one keyed table, so they can be
    expressed as row-level predicates instead of set operations.
    """
    warehouse = Warehouse(spark, source, store)
    assigned_ids = warehouse.read("assignments").select(
        col("employee_id").alias("emp_id")
    )
    is_high_earner = col("salary") > HIGH_SALARY_THRESHOLD
    cohort_conditions = {
        "well_paid_or_recent": is_high_earner | (col("hire_date") > RECENT_SINCE),
        "well_paid_it": is_high_earner & (col("department") == "IT"),
        "never_assigned": ~col("assigned"),
    }
    cohort = explode_condition_labels(cohort_conditions).alias("cohort")
    return (
        flag_matches(
            warehouse.read_declared("employees"), assigned_ids, "emp_id", "assigned"
        )
        .select(cohort, "emp_id", full_name().alias("full_name"), "salary")
        .filter("cohort IS NOT NULL")
    )


def assigned_employees(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return employees with at least one assignment, flagging those on an active project."""
    warehouse = Warehouse(spark, source, store)
    active_projects = (
        warehouse.read("projects")
        .filter("status = 'Active'")
        .select("project_id", "status")
    )
    assignees = (
        warehouse.read("assignments")
        .join(active_projects, "project_id", "left")
        .groupBy(col("employee_id").alias("emp_id"))
        .agg(bool_or(isnotnull("status")).alias("on_active_project"))
    )
    employees = warehouse.read_declared("employees").select(
        "emp_id", "department", "salary"
    )
    return employees.join(assignees, "emp_id")


def employee_managers(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each employee's direct manager, or null if no manager record matches."""
    employees = Warehouse(spark, source, store).read_declared("employees")
    staff = employees.select("emp_id", full_name().alias("employee"), "manager_id")
    managers = employees.select("emp_id", full_name()).toDF("manager_emp_id", "manager")
    return staff.join(managers, expr("manager_id = manager_emp_id"), "left").drop(
        "manager_id"
    )
