"""Data quality checks that validate existing tables against proposed constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyhouse.operators import constraints
from tallyhouse.operators.constraints import Check, ForeignKey, Rule, Unique
from tallyhouse.plans.workforce.tables import PROJECT_STATUSES
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import primary_key_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Replace


def employee_constraint_violations(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return all violations of the proposed employee constraints.

    Also writes ``employee_rule_readiness``, which shows whether each rule can be enforced now.
    """
    warehouse = Warehouse(spark, source, store)
    has_full_name = isnotnull("first_name") & isnotnull("last_name")
    rules = [
        Check("name_required", has_full_name, constraints.NOT_NULL_VIOLATION),
        Check("age_range", col("age").between(18, 65)),
        constraints.positive_check("salary"),
        Unique("unique_email", ["email"], order="emp_id"),
        Unique("unique_phone", ["phone"], order="emp_id"),
        ForeignKey(
            "department_exists",
            "dept_id",
            warehouse.read("departments").select("dept_id"),
        ),
    ]
    return _evaluate_rules(warehouse, "employees", rules, "employee_rule_readiness")


def project_constraint_violations(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return all violations of the proposed project constraints, such as invalid date ranges.

    Also writes ``project_rule_readiness``, which shows whether each rule can be enforced now.
    """
    warehouse = Warehouse(spark, source, store)
    rules = [
        *constraints.required("project_name"),
        *constraints.max_length_checks(project_name=100, status=20),
        constraints.positive_check("budget"),
        constraints.allowed_values_check("status", PROJECT_STATUSES),
        Check("ends_after_start", col("end_date") > col("start_date")),
        Unique(
            "unique_name_in_department", ["dept_id", "project_name"], order="project_id"
        ),
        ForeignKey(
            "department_exists",
            "dept_id",
            warehouse.read("departments").select("dept_id"),
        ),
    ]
    return _evaluate_rules(warehouse, "projects", rules, "project_rule_readiness")


def duplicate_assignment_keys(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find potential duplicate assignments with the same employee, project and date."""
    return constraints.find_duplicate_keys(
        Warehouse(spark, source, store).read("assignments"),
        ["employee_id", "project_id", "assignment_date"],
        F.min("assignment_id").alias("first_assignment_id"),
        F.max("assignment_id").alias("last_assignment_id"),
    )


def _evaluate_rules(
    warehouse: Warehouse, table: str, rules: list[Rule], report_name: str
) -> DataFrame:
    violations = constraints.violations(warehouse.read(table), rules)
    violations = materialize(
        violations.select(primary_key_of(table), "rule", "sqlstate")
    )
    warehouse.publish(
        {report_name: Replace(constraints.summarize_violations(violations, rules))}
    )
    return violations
