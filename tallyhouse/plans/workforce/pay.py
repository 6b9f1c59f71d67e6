"""Reports on salaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct, when

from tallyhouse.functions.money import TOTAL, mean
from tallyhouse.functions.text import full_name
from tallyhouse.operators.ordered import number_rows, rank_rows
from tallyhouse.scratch import materialize
from tallyhouse.sources.views import publish_view
from tallyhouse.sources.warehouse import Warehouse

HIGH_EARNER_THRESHOLD = 55_000


def salary_totals(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the maximum salary, minimum salary and total payroll as a single row."""
    employees = Warehouse(spark, source, store).read_declared("employees")
    return employees.agg(
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("salary").cast(TOTAL).alias("total_payroll"),
    )


def department_profile(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Aggregate salaries by department name, including names missing from ``departments``.

    ``max_name`` is the name that sorts last and is unrelated to salary; see ``top_earner_id``.
    """
    employees = Warehouse(spark, source, store).read_declared("employees")
    sort_key = when(isnotnull("salary"), struct(-col("salary"), "emp_id"))
    return employees.groupBy("department").agg(
        count("*").alias("total_employees"),
        mean("salary").alias("avg_salary"),
        F.max("salary").alias("greatest_value"),
        F.min("salary").alias("least_value"),
        F.max(full_name()).alias("max_name"),
        min_by("emp_id", sort_key).alias("top_earner_id"),
    )


def salary_ladder(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Assign row numbers to all employees by descending salary, nulls first."""
    employees = Warehouse(spark, source, store).read_declared("employees")
    salaries = employees.select("emp_id", full_name().alias("emp_name"), "salary")
    return number_rows(salaries, [-col("salary"), "emp_id"], "position")


def high_earners(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    above: int = HIGH_EARNER_THRESHOLD,
) -> DataFrame:
    """Publish a view of employees above the salary threshold, numbered by descending salary."""
    return publish_view(
        Warehouse(spark, source, store), "high_earners", top_paid, above=above
    )


def top_paid(house: Warehouse, above: int = HIGH_EARNER_THRESHOLD) -> DataFrame:
    earners = materialize(
        house.read_declared("employees")
        .filter(col("salary") > above)
        .join(house.read("departments"), "dept_id")
        .select("emp_id", full_name().alias("emp_name"), "salary", "dept_name")
    )
    return number_rows(earners, [-col("salary"), "emp_id"], "position")


def earners_above_any_sales(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    department: str = "Sales",
) -> DataFrame:
    """Return employees who earn more than the minimum salary in ``department``."""
    employees = Warehouse(spark, source, store).read_declared("employees")
    min_salary = (
        employees.filter(col("department") == department).agg(F.min("salary")).scalar()
    )
    return employees.filter(col("salary") > min_salary).select(
        "emp_id", "department", "salary"
    )


def salary_rank_with_hours(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each employee's salary rank within their department and mean hours per assignment.

    Null salaries rank first, and ties share a rank.
    """
    warehouse = Warehouse(spark, source, store)
    avg_hours = (
        warehouse.read("assignments")
        .groupBy(col("employee_id").alias("emp_id"))
        .agg(mean("hours_worked").alias("avg_hours"))
    )
    return (
        rank_rows(
            warehouse.read("employees"), ["department"], -col("salary"), "rank_in_dept"
        )
        .join(avg_hours, "emp_id", "left")
        .select(
            "emp_id",
            full_name().alias("full_name"),
            "department",
            "avg_hours",
            "rank_in_dept",
        )
    )
