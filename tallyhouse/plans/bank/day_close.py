"""End-of-day processing as a single restartable job."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.functions.dates import DEFAULT_AS_OF, daily_run_id
from tallyhouse.operators.joins import repeat_rows, union_all
from tallyhouse.operators.keys import KeyedTable, enforce_key_constraints
from tallyhouse.plans.bank import fraud, payroll, reports, row_writes, transfers
from tallyhouse.plans.bank.tables import BANK_TABLES
from tallyhouse.scratch import compressed_by, workspace
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import primary_key_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Replace, View, Write


def close_banking_day(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the day's writes, transfers and payroll, refresh the reports, and publish the results.

    Each step reads the previous step's output, staged in a draft that is hidden from readers. A
    restart resumes after the last completed step, and rerunning a closed day is a no-op. Returns
    the number of items each step has processed in this store, by outcome.
    """
    house = Warehouse(spark, source, store)
    run_id = daily_run_id("close_banking_day", as_of)
    if not house.finished(run_id):
        draft = house.draft(run_id)
        for step_index, step in enumerate(_day_close_steps(draft, as_of)):
            if not draft.finished(run_id, step_index):
                # The data is mostly hex ids, which Spark's default codec compresses poorly.
                with workspace(spark), compressed_by("zstd"):
                    draft.publish(step(), run_id, step_index)
        house.adopt(draft)
    return house.read("day_close_summary")


def _day_close_steps(
    house: Warehouse, as_of: datetime
) -> list[Callable[[], dict[str, Write]]]:
    return [
        partial(checked_writes, house),
        partial(transfers.settlement, house, house.read("transfer_requests"), as_of),
        partial(payroll.payout, house, house.read("payroll_batches"), as_of),
        partial(_build_report_writes, house, as_of),
    ]


def checked_writes(house: Warehouse) -> dict[str, Write]:
    """Apply new feed changes in ascending id order, enforcing all table constraints at each one.

    Earlier days are closed, so late-arriving changes are ordered with the current day's changes.
    """
    changes = row_writes.unapplied_changes(house)
    if changes is None:
        return {}

    def build_keyed_table(table: str) -> KeyedTable:
        rules = BANK_TABLES[table]
        checked = row_writes.with_check_violations(
            row_writes.decode_writes(changes, table), table
        )
        key_constraints = (
            primary_key_of(table),
            rules.unique,
            rules.parents,
            rules.cascading,
        )
        return KeyedTable(house.read(table), checked, *key_constraints)

    validated = enforce_key_constraints(
        run_concurrently(house.spark, build_keyed_table, BANK_TABLES)
    )
    return row_writes.apply_writes(
        house, "close_banking_day", validated.get, revising=False
    )


def closing_fraud_flags(house: Warehouse) -> DataFrame:
    """Return the fraud report as of the last close.

    Duplicate rows grow quadratically with an account's transaction count, so they are stored as
    counts and expanded on read.
    """
    return repeat_rows(house.read("closing_flag_counts"), "times")


def _build_report_writes(house: Warehouse, as_of: datetime) -> dict[str, Write]:
    """Build writes for the closing report snapshots, plus live views under the standard names."""
    # An exchange rate expired by the day's writes must not block the close.
    balances = View.of(reports.ranked_balances, as_of=as_of, require_rates=False)
    views = {
        "customer_balance_summary": balances,
        "daily_transaction_report": View.of(reports.daily_volumes),
    }
    flag_counts = fraud.fraud_flag_counts(house)
    closing_flags = View.of(closing_fraud_flags)
    if house.stores("closing_suspicious_activity"):
        # If this report is already stored as a table, it must remain a table.
        closing_flags = Replace(repeat_rows(flag_counts, "times"))
    return {
        **views,
        **{
            f"closing_{name}": Replace(view.evaluate(house))
            for name, view in views.items()
        },
        "suspicious_activity": View.of(fraud.fraud_flags),
        "closing_flag_counts": Replace(flag_counts),
        "closing_suspicious_activity": closing_flags,
        "salary_summary": Replace(reports.monthly_salaries(house)),
        "day_close_summary": Replace(_summarise_outcomes(house)),
    }


def _summarise_outcomes(house: Warehouse) -> DataFrame:
    outcomes = {
        "writes": house.read("row_change_outcomes").select(
            coalesce("reason", lit("applied"))
        ),
        "transfers": house.read("transfer_outcomes").select("code"),
        "payroll": house.read("payroll_results").select("code"),
        "audit": house.read("audit_log").select("action"),
    }
    all_outcomes = union_all(
        df.toDF("outcome").withColumn("step", lit(step))
        for step, df in outcomes.items()
    )
    return all_outcomes.groupBy("step", "outcome").agg(count("*").alias("row_count"))
