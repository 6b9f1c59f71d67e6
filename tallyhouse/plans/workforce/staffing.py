"""Reports that join employees and projects to departments and identify unmatched rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import (
    bucketed_lookup_join,
    find_childless_parents,
    flag_matches,
    union_all,
    outer_join_children,
)
from tallyhouse.sources.warehouse import Warehouse


def employee_placements(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return every employee with the name and location of their department, if it exists."""
    warehouse = Warehouse(spark, source, store)
    return bucketed_lookup_join(_staff(warehouse), _departments(warehouse), "dept_id")


def department_staff(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Left join departments to employees; an empty department yields one null-padded row."""
    warehouse = Warehouse(spark, source, store)
    return outer_join_children(_departments(warehouse), _staff(warehouse), "dept_id")


def department_portfolios(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Full outer join departments to projects, keeping unmatched rows from both sides."""
    warehouse = Warehouse(spark, source, store)
    projects = warehouse.read("projects").select(
        "dept_id", "project_id", "project_name", "budget"
    )
    return outer_join_children(
        _departments(warehouse), projects, "dept_id", keep_orphans=True
    )


def staff_in_building(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    building: str = "Building A",
) -> DataFrame:
    """Return all employees, flagging those whose department is in ``building``.

    ``dept_name`` is null for all other employees.
    """
    warehouse = Warehouse(spark, source, store)
    building_departments = _departments(warehouse).filter(col("location") == building)
    return bucketed_lookup_join(
        _staff(warehouse), building_departments, "dept_id"
    ).select(
        "emp_id", "salary", "dept_name", isnotnull("location").alias("in_building")
    )


def staffing_orphans(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return employees with no matching department and departments with no employees."""
    warehouse = Warehouse(spark, source, store)
    employees = _staff(warehouse)
    departments = _departments(warehouse)
    unmatched_employees = bucketed_lookup_join(
        employees, departments, "dept_id", "left_anti"
    ).select(
        lit("Employee without department").alias("record_status"), "emp_id", "emp_name"
    )
    empty_departments = find_childless_parents(
        departments, employees, "dept_id"
    ).select(
        lit("Department without employees").alias("record_status"),
        "dept_id",
        "dept_name",
    )
    return union_all([unmatched_employees, empty_departments])


def department_names_in_use(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the distinct department names in ``employees``, flagging those in ``departments``."""
    warehouse = Warehouse(spark, source, store)
    used_names = warehouse.read_declared("employees").select("department").distinct()
    known_names = warehouse.read("departments").select(
        col("dept_name").alias("department")
    )
    return flag_matches(used_names, known_names, "department", "is_known")


def _staff(warehouse: Warehouse) -> DataFrame:
    emp_name = full_name().alias("emp_name")
    return warehouse.read_declared("employees").select(
        "emp_id", emp_name, "salary", "dept_id"
    )


def _departments(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("departments").select("dept_id", "dept_name", "location")
