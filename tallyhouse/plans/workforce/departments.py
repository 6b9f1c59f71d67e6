"""Department reports.

The dashboard and the stored summary include the fan-out of joining a department's employees to
its projects. They multiply each side's aggregates instead of materializing that join.
``department_true_costs`` counts each row once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.dates import start_of_month
from tallyhouse.functions.money import MONEY, TOTAL, safe_divide, coalesce_zero, total
from tallyhouse.operators.joins import tiled_join, outer_join_children
from tallyhouse.sources.views import publish_view, refresh_report
from tallyhouse.sources.warehouse import Warehouse

HOURS_TYPE = "decimal(38,1)"


def with_staff_totals(house: Warehouse) -> DataFrame:
    """Return departments with ``headcount`` and the count, sum, max and min of non-null salaries."""
    staff_totals = (
        house.read_declared("employees")
        .groupBy("dept_id")
        .agg(
            count("*").alias("headcount"),
            count("salary").alias("salaried"),
            F.sum("salary").alias("salaries"),
            F.max("salary").alias("top_salary"),
            F.min("salary").alias("bottom_salary"),
        )
    )
    joined = house.read("departments").join(staff_totals, "dept_id", "left")
    return joined.fillna(0, ["headcount", "salaried"])


def department_headcounts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """List departments by descending headcount, including those with no employees."""
    return (
        with_staff_totals(Warehouse(spark, source, store))
        .select("dept_id", "dept_name", col("headcount").alias("employee_count"))
        .orderBy(desc("employee_count"), "dept_id")
    )


def well_paid_departments(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    salary_threshold: int = 50_000,
) -> DataFrame:
    """List the departments whose average salary exceeds ``salary_threshold``."""
    salary_sum = col("salaries")
    salary_count = col("salaried")
    return (
        with_staff_totals(Warehouse(spark, source, store))
        .filter(salary_sum > salary_count * salary_threshold)
        .select(
            "dept_id",
            "dept_name",
            (salary_sum.cast("double") / salary_count).alias("avg_salary"),
        )
    )


def dept_statistics(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish a view of headcount and salary statistics grouped by department name.

    Departments with no employees are included.
    """
    return publish_view(Warehouse(spark, source, store), "dept_statistics", pay_ranges)


def pay_ranges(house: Warehouse) -> DataFrame:
    return (
        with_staff_totals(house)
        .groupBy("dept_name")
        .agg(
            F.sum("headcount").alias("employee_count"),
            try_divide(F.sum("salaries").cast("double"), F.sum("salaried")).alias(
                "avg_salary"
            ),
            F.max("top_salary").alias("maximum_salary"),
            F.min("bottom_salary").alias("minimum_salary"),
        )
    )


def dept_dashboard(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish a management view of headcount, salary and project budget per department."""
    return publish_view(
        Warehouse(spark, source, store), "dept_dashboard", dashboard_figures
    )


def dashboard_figures(house: Warehouse) -> DataFrame:
    employee_count = _fanout_total("headcount", "project_count", "bigint")
    budget = _fanout_total("project_budgets", "headcount")
    return _with_staff_and_projects(house).select(
        "dept_id",
        "dept_name",
        "location",
        employee_count.alias("employee_count"),
        safe_divide(col("salaries"), col("salaried"), places=2)
        .cast(MONEY)
        .alias("avg_salary"),
        budget.alias("total_project_budget"),
        safe_divide(budget, employee_count, places=0).alias("budget_per_employee"),
    )


def refresh_dept_summary(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Refresh and return the stored employee and project totals for each department."""
    warehouse = Warehouse(spark, source, store)
    summary = _with_staff_and_projects(warehouse).select(
        "dept_id",
        "dept_name",
        col("headcount").alias("total_employees"),
        _fanout_total("salaries", "project_count").alias("total_salaries"),
        col("project_count").alias("total_projects"),
        _fanout_total("project_budgets", "headcount").alias("total_project_budget"),
    )
    return refresh_report(warehouse, "dept_summary", summary, unique_key=["dept_id"])


def department_true_costs(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute each department's costs and project hours without the dashboard's join fan-out.

    ``borrowed_hours`` is time logged on the department's projects by employees outside it.
    """
    warehouse = Warehouse(spark, source, store)
    employee_depts = warehouse.read("employees").select(
        "emp_id", col("dept_id").alias("home_id")
    )
    is_cross_department = isnotnull("emp_id") & ~col("home_id").eqNullSafe(
        col("dept_id")
    )
    hours = (
        _assignments_with_department(warehouse)
        .join(employee_depts, expr("employee_id = emp_id"), "left")
        .groupBy("dept_id")
        .agg(
            F.sum("hours_worked").alias("total_hours"),
            F.sum(when(is_cross_department, col("hours_worked"))).alias(
                "borrowed_hours"
            ),
        )
    )
    return (
        _with_staff_and_projects(warehouse)
        .join(hours, "dept_id", "left")
        .select(
            "dept_id",
            col("headcount").alias("employee_count"),
            coalesce_zero("salaries").alias("total_salaries"),
            "project_count",
            coalesce_zero("project_budgets").alias("total_budget"),
            coalesce_zero("total_hours", HOURS_TYPE).alias("total_hours"),
            coalesce_zero("borrowed_hours", HOURS_TYPE).alias("borrowed_hours"),
        )
    )


def department_roster(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return every employee-project pair within each department.

    A department with no employees or no projects has nulls in the corresponding columns.
    """
    warehouse = Warehouse(spark, source, store)
    departments = warehouse.read("departments").select("dept_id", "dept_name")
    employees = warehouse.read_declared("employees").select(
        "dept_id", "emp_id", "salary"
    )
    projects = warehouse.read("projects").select("dept_id", "project_id", "budget")
    return tiled_join(
        outer_join_children(departments, employees, "dept_id"),
        outer_join_children(departments.select("dept_id"), projects, "dept_id"),
        "dept_id",
    )


def department_month_grid(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Aggregate hours worked by department and month, filling missing combinations with zero.

    Only months with at least one assignment are included.
    """
    warehouse = Warehouse(spark, source, store)
    month = start_of_month("assignment_date")
    # The array size is bounded by the number of distinct months, not the number of assignments.
    months = warehouse.read("assignments").agg(collect_set(month)).scalar()
    monthly_totals = (
        _assignments_with_department(warehouse)
        .groupBy("dept_id", month.alias("month"))
        .agg(
            count("*").alias("bookings"),
            total("hours_worked", HOURS_TYPE).alias("hours"),
        )
    )
    return (
        warehouse.read("departments")
        .select("dept_id", months.alias("months"))
        .select("dept_id", explode("months").alias("month"))
        .join(monthly_totals, ["dept_id", "month"], "left")
        .withColumns(
            {
                "bookings": coalesce_zero("bookings", "bigint"),
                "hours": coalesce_zero("hours", HOURS_TYPE),
            }
        )
    )


def _with_staff_and_projects(house: Warehouse) -> DataFrame:
    project_totals = (
        house.read("projects")
        .groupBy("dept_id")
        .agg(
            count("*").alias("project_count"), F.sum("budget").alias("project_budgets")
        )
    )
    return (
        with_staff_totals(house)
        .join(project_totals, "dept_id", "left")
        .fillna(0, ["project_count"])
    )


def _fanout_total(
    total_column: str, other_count_column: str, data_type: str = TOTAL
) -> Column:
    """Multiply a total by the other side's row count (at least 1) to reproduce join fan-out."""
    return coalesce_zero(
        col(total_column) * greatest(other_count_column, lit(1)), data_type
    )


def _assignments_with_department(house: Warehouse) -> DataFrame:
    project_depts = house.read("projects").select("project_id", "dept_id")
    return house.read("assignments").join(project_depts, "project_id")
