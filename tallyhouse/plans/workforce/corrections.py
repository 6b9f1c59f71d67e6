"""Apply employee updates from the change feed, directly or through a single-department view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from tallyhouse.operators import change_feed
from tallyhouse.plans.feeds import (
    RAW_CHANGE_COLUMNS,
    read_requested_changes,
    select_skipped_changes,
)
from tallyhouse.plans.workforce.hiring import to_employee_schema, with_new_ids
from tallyhouse.plans.workforce.tables import EMPLOYEE_DEFAULTS, IT_DEPT_ID, SALARY_TYPE
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import columns_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Replace, Write

_CORRECTABLE_COLUMNS = ("manager_id", "email", "hire_date")
_VIEW_COLUMNS = ("first_name", "last_name", "dept_id", "salary")


def apply_employee_corrections(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Apply manager, email and hire date updates from the feed, and flag changed employees.

    Each column is last-write-wins, including explicit nulls. Malformed or unmatched updates are
    written to ``skipped_corrections``.
    """
    warehouse = Warehouse(spark, source, store)
    outcomes_table = "correction_outcomes"
    employees_before = warehouse.read("employees")

    def build_writes(updates: DataFrame) -> dict[str, Write]:
        decoded = change_feed.decode(
            updates, columns_of("employees", *_CORRECTABLE_COLUMNS)
        )
        joined = change_feed.join_target_records(
            decoded, employees_before.select("emp_id"), "emp_id"
        )
        unmatched_reason = when(isnull("emp_id"), "record_not_found")
        validated = materialize(
            joined.withColumn("reason", coalesce("flaw", unmatched_reason))
        )
        outcomes = validated.select(
            "change_id", "emp_id", *_CORRECTABLE_COLUMNS, "reason"
        )
        previous_outcomes = warehouse.read_if_stored(outcomes_table)
        latest_updates = change_feed.merge_accepted_updates(
            outcomes, previous_outcomes, "emp_id", _CORRECTABLE_COLUMNS
        )
        return {
            "employees": Replace(
                change_feed.build_partial_update(
                    employees_before, latest_updates, "emp_id", _CORRECTABLE_COLUMNS
                ).table
            ),
            "skipped_corrections": Append(select_skipped_changes(validated)),
            outcomes_table: Append(outcomes),
        }

    warehouse.consume(
        read_requested_changes(warehouse, "employees", "UPDATE"),
        "change_id",
        outcomes_table,
        build_writes,
    )
    values = struct(*_CORRECTABLE_COLUMNS)
    return (
        warehouse.read("employees")
        .join(employees_before.select("emp_id", values.alias("before")), "emp_id")
        .select(
            "emp_id", *_CORRECTABLE_COLUMNS, (values != col("before")).alias("changed")
        )
    )


def write_through_it_view(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    dept_id: int = IT_DEPT_ID,
) -> DataFrame:
    """Apply employee inserts and updates through a view restricted to one department.

    Writes may set only names, department id and salary. An update must target an employee in the
    department, and every resulting row must belong to it. Updates are applied in ascending change
    id order, regardless of which run they arrive in.
    """
    warehouse = Warehouse(spark, source, store)
    outcomes_table = "view_write_outcomes"
    history_table = "view_updates"

    def build_writes(changes: DataFrame) -> dict[str, Write]:
        employees = warehouse.read("employees")
        decoded = change_feed.decode(changes, columns_of("employees", *_VIEW_COLUMNS))
        view = change_feed.View(
            employees, "emp_id", _VIEW_COLUMNS, col("dept_id") == dept_id
        )
        validated = materialize(view.judge(decoded, EMPLOYEE_DEFAULTS))

        accepted = validated.filter("outcome = 'written'")
        updates = accepted.filter("action = 'UPDATE'").select(
            "change_id", "emp_id", *_VIEW_COLUMNS, col("flaw").alias("reason")
        )
        previous_updates = warehouse.read_if_stored(history_table)
        latest_updates = change_feed.merge_accepted_updates(
            updates, previous_updates, "emp_id", _VIEW_COLUMNS
        )
        updated_employees = change_feed.build_partial_update(
            employees, latest_updates, "emp_id", _VIEW_COLUMNS
        ).table
        inserts = accepted.filter("action = 'INSERT'").select("change_id", "result.*")
        new_hires, sequence_write = with_new_ids(warehouse, inserts)
        rejected = validated.filter("outcome != 'written'").select(
            *RAW_CHANGE_COLUMNS, "outcome"
        )
        return {
            **sequence_write,
            "employees": Replace(
                updated_employees.unionByName(to_employee_schema(warehouse, new_hires))
            ),
            "refused_view_writes": Append(rejected),
            history_table: Append(updates),
            outcomes_table: Append(
                validated.select("change_id", "action", "outcome", "result.salary")
            ),
        }

    warehouse.consume(
        read_requested_changes(warehouse, "employees", "INSERT", "UPDATE"),
        "change_id",
        outcomes_table,
        build_writes,
    )
    return warehouse.read(outcomes_table).withColumn(
        "salary", col("salary").cast(SALARY_TYPE)
    )
