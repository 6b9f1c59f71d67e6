"""Run the bank's bulk jobs in sequence and report control totals from the audit log."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    max_by,
    min_by,
    when,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.functions.money import TOTAL, coalesce_zero, total
from tallyhouse.plans.bank.accounts import open_customer_accounts
from tallyhouse.plans.bank.audit import AUDIT_LOG
from tallyhouse.plans.bank.loads import (
    load_accounts,
    load_customers,
    load_transactions_atomic,
)
from tallyhouse.plans.bank.merges import (
    merge_customer_changes,
    merge_transaction_status,
)
from tallyhouse.plans.bank.postings import post_pending_transfers
from tallyhouse.sources.warehouse import Warehouse

BULK_JOBS = {
    "load_customers": load_customers,
    "merge_customer_changes": partial(merge_customer_changes, updates_only=True),
    "load_accounts": load_accounts,
    "open_customer_accounts": open_customer_accounts,
    "load_transactions_atomic": load_transactions_atomic,
    "merge_transaction_status": merge_transaction_status,
    "post_pending_transfers": post_pending_transfers,
}
# Column summed for each table's control total, regardless of currency.
CONTROL_COLUMNS = {
    "bank_customers": "daily_limit_kzt",
    "bank_accounts": "balance",
    "bank_transactions": "amount",
}


def audit_bulk_writes(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the loads, merges, account opening and bulk posting, and summarise their audit entries.

    Each job reads the previous job's output and publishes its tables together with its audit rows,
    so a restart resumes where the run stopped. Returns the number of records written, the number
    actually changed and the net change in the control total, per job, table and action. Opening
    balances are arbitrary, so their net change is null.
    """
    store = Warehouse(spark, source, store).store
    for job in BULK_JOBS.values():
        job(spark, source, store, as_of)

    group_cols = ["job", "table_name", "action"]
    net_change = total(_control_amount("after") - _control_amount("before"))
    return (
        Warehouse(spark, source, store)
        .read(AUDIT_LOG)
        .filter(col("job").isin(*BULK_JOBS))
        .groupBy(*group_cols, "record_id")
        .agg(
            min_by("old_values", "publication").alias("before"),
            max_by("new_values", "publication").alias("after"),
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("record_count"),
            count_if(~col("before").eqNullSafe(col("after"))).alias("changed_count"),
            when(col("job") != "open_customer_accounts", net_change).alias(
                "net_change"
            ),
        )
    )


def _control_amount(image_col: str) -> Column:
    amounts = [
        when(col("table_name") == table, from_json(image_col, f"{name} {TOTAL}")[name])
        for table, name in CONTROL_COLUMNS.items()
    ]
    return coalesce_zero(coalesce(*amounts))
