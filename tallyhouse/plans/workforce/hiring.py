"""Insert employees from the change feed, applying column defaults and sequential ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.text import full_name
from tallyhouse.operators import change_feed, constraints, mutations
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.feeds import read_requested_changes, select_skipped_changes
from tallyhouse.plans.workforce.tables import EMPLOYEE_DEFAULTS, EMPLOYEE_LENGTHS
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import columns_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Replace, Write

_NAME_COLUMNS = ("first_name", "last_name")
_EMPLOYMENT_COLUMNS = ("department", "salary", "hire_date", "status")
_SEQUENCE = "last_employee_id"


def hire_employees(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Insert new hires from the feed and return their assigned ids and employment details.

    Omitted columns use their defaults. Inserts with invalid values are written to ``skipped_hires``.
    """
    warehouse = Warehouse(spark, source, store)
    outcomes_table = "hire_outcomes"

    def build_writes(inserts: DataFrame) -> dict[str, Write]:
        validated = materialize(_validate_hires(inserts))
        new_hires, sequence_write = with_new_ids(
            warehouse, validated.filter("reason IS NULL")
        )
        hire_details = new_hires.select(
            "change_id", "emp_id", full_name().alias("full_name"), *_EMPLOYMENT_COLUMNS
        )
        return {
            **sequence_write,
            "employees": Append(to_employee_schema(warehouse, new_hires)),
            "hires": Append(hire_details),
            "skipped_hires": Append(select_skipped_changes(validated)),
            outcomes_table: Append(validated.select("change_id", "reason")),
        }

    warehouse.consume(
        read_requested_changes(warehouse, "employees", "INSERT"),
        "change_id",
        outcomes_table,
        build_writes,
    )
    return warehouse.read("hires")


def hire_if_absent(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Insert employees from the feed, deduplicating by first and last name.

    Only the first insert for a name not already in the employee table is applied.
    """
    warehouse = Warehouse(spark, source, store)
    outcomes_table = "conditional_hires"

    def build_writes(inserts: DataFrame) -> dict[str, Write]:
        decoded = materialize(
            change_feed.decode(inserts, columns_of("employees", *_NAME_COLUMNS))
        )
        name_columns = [col(f"{name}.value").alias(name) for name in _NAME_COLUMNS]
        candidates = decoded.filter("flaw IS NULL").select("change_id", *name_columns)
        outcomes = materialize(
            mutations.presence(
                warehouse.read("employees"), candidates, _NAME_COLUMNS, "change_id"
            )
        )
        new_hires, sequence_write = with_new_ids(
            warehouse, outcomes.filter("outcome = 'inserted'")
        )
        return {
            **sequence_write,
            "employees": Append(to_employee_schema(warehouse, new_hires)),
            outcomes_table: Append(outcomes),
        }

    warehouse.consume(
        read_requested_changes(warehouse, "employees", "INSERT"),
        "change_id",
        outcomes_table,
        build_writes,
    )
    return warehouse.read(outcomes_table)


def with_new_ids(
    warehouse: Warehouse, inserts: DataFrame
) -> tuple[DataFrame, dict[str, Write]]:
    """Assign the next ``emp_id`` values to inserts in ``change_id`` order.

    Publish the returned write together with the rows. It records the highest id issued, so that
    a deleted employee's id is never reused.
    """
    issued_ids = warehouse.read("employees").select("emp_id")
    if warehouse.stores(_SEQUENCE):
        issued_ids = issued_ids.union(warehouse.read(_SEQUENCE))
    elif warehouse.stores("employees"):
        issued_ids = issued_ids.union(
            warehouse.read_source("employees").select("emp_id")
        )
    last_id = issued_ids.agg(F.max("emp_id")).first()[0] or 0
    new_hires = materialize(
        number_rows(inserts, ["change_id"], "emp_id", first=last_id + 1)
    )
    high_water_mark = new_hires.agg(
        coalesce(F.max("emp_id"), lit(last_id)).alias("emp_id")
    )
    return new_hires, {_SEQUENCE: Replace(high_water_mark)}


def to_employee_schema(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    return mutations.complete(df, warehouse.read("employees").schema, EMPLOYEE_DEFAULTS)


def _validate_hires(inserts: DataFrame) -> DataFrame:
    """Decode inserts, apply column defaults and set ``reason`` on invalid rows."""
    columns = columns_of("employees", *_NAME_COLUMNS, *_EMPLOYMENT_COLUMNS)
    values = change_feed.resolve_insert_values(columns, EMPLOYEE_DEFAULTS)
    candidates = change_feed.decode(inserts, columns).withColumns(values)
    validated = constraints.with_first_violation(
        candidates, constraints.max_length_checks(**EMPLOYEE_LENGTHS)
    )
    return validated.withColumn("reason", coalesce("flaw", "rule"))
