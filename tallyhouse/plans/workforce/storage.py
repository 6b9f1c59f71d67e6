"""Materialized copies of the workforce tables, each clustered for one query pattern.

Filtering on a copy's leading clustering columns enables file skipping.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lower, year

from tallyhouse.functions.text import full_name
from tallyhouse.sources.layouts import cluster_by_keys
from tallyhouse.sources.views import refresh_report
from tallyhouse.sources.warehouse import Warehouse


def store_employees_by_pay(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write names and salaries clustered by department and descending salary, for range scans."""
    warehouse = Warehouse(spark, source, store)
    emp_name = full_name().alias("emp_name")
    salaries = warehouse.read_declared("employees").select(
        "dept_id", "salary", "emp_id", emp_name
    )
    clustered = cluster_by_keys(salaries, "dept_id", desc("salary"), "emp_id")
    return refresh_report(warehouse, "employees_by_pay", clustered)


def store_employees_by_name(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write employees clustered by lowercase full name, for case-insensitive search."""
    warehouse = Warehouse(spark, source, store)
    employees = warehouse.read_declared("employees").withColumn(
        "name_key", lower(full_name())
    )
    return refresh_report(
        warehouse, "employees_by_name", cluster_by_keys(employees, "name_key", "emp_id")
    )


def store_employees_by_hire_year(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write employees clustered by hire year, and return the number of hires per year."""
    warehouse = Warehouse(spark, source, store)
    employees = warehouse.read_declared("employees").withColumn(
        "hire_year", year("hire_date")
    )
    report = refresh_report(
        warehouse,
        "employees_by_year",
        cluster_by_keys(employees, "hire_year", "emp_id"),
    )
    return report.groupBy("hire_year").agg(count("*").alias("hired"))


def store_expensive_projects(
    spark: SparkSession, source: str, store: str | None = None, above: int = 80_000
) -> DataFrame:
    """Write the id, name and budget of projects above the threshold, clustered by budget."""
    warehouse = Warehouse(spark, source, store)
    expensive_projects = warehouse.read("projects").filter(col("budget") > above)
    budgets = expensive_projects.select("project_id", "project_name", "budget")
    return refresh_report(
        warehouse,
        "expensive_projects",
        cluster_by_keys(budgets, "budget", "project_id"),
    )
