"""Views of the employee table for other teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.workforce.tables import HR_DEPT_ID
from tallyhouse.sources.views import define_views, publish_view
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import View


def employee_details(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    view: str = "employee_details",
) -> DataFrame:
    """Publish a live view of employees with their department, location and salary band.

    Employees with no matching department are excluded. See ``sources.views`` to rename or drop
    the view.
    """
    return publish_view(Warehouse(spark, source, store), view, banded_employees)


def banded_employees(house: Warehouse) -> DataFrame:
    salary = col("salary")
    salary_level = (
        when(salary > 60_000, "High").when(salary >= 50_000, "Medium").otherwise("Low")
    )
    return (
        _employees_with_full_name(house)
        .join(house.read("departments"), "dept_id")
        .select(
            "emp_id",
            "emp_name",
            salary,
            "dept_name",
            "location",
            salary_level.alias("salary_level"),
        )
    )


def audience_extracts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish restricted employee views for the HR and finance teams.

    ``hr_employees`` exposes all columns for the HR department; ``finance_employees`` exposes only
    id, name and salary for all employees.
    """
    warehouse = Warehouse(spark, source, store)
    define_views(warehouse, extract_views())
    return both_extracts(warehouse)


def extract_views() -> dict[str, View]:
    return {
        "hr_employees": View.of(hr_extract),
        "finance_employees": View.of(finance_extract),
    }


def hr_extract(house: Warehouse) -> DataFrame:
    return _employees_with_full_name(house).filter(col("dept_id") == HR_DEPT_ID)


def finance_extract(house: Warehouse) -> DataFrame:
    return _employees_with_full_name(house).select("emp_id", "emp_name", "salary")


def both_extracts(house: Warehouse) -> DataFrame:
    """Read both published extracts by name and union them with an ``audience`` column."""
    return union_all(
        house.read(f"{audience}_employees").withColumn("audience", lit(audience))
        for audience in ("hr", "finance")
    ).select("audience", "emp_id", "emp_name", "salary", "dept_id", "email")


def _employees_with_full_name(house: Warehouse) -> DataFrame:
    return house.read_declared("employees").withColumn("emp_name", full_name())
