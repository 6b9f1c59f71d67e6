"""Validate, route and post payroll batches.

A batch specifies a company account and a list of payments, each a JSON object with an ``iin``
(national ID) and an ``amount`` in the company's currency. Payee status and daily limits are not
checked. All jobs fail if the tables contain duplicate national IDs or account numbers.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    forall,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions import documents
from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.functions.ids import name_based_uuid, hash_key64
from tallyhouse.functions.money import (
    MONEY,
    TOTAL,
    coalesce_zero,
    round_to_cents,
    total,
)
from tallyhouse.operators.admission import admit_in_order, credit, debit
from tallyhouse.operators.joins import split_by_bloom_filter, bloom_anti_join
from tallyhouse.plans.bank.audit import AuditedWrites
from tallyhouse.plans.bank.integrity import require_unique_party_keys
from tallyhouse.plans.bank.postings import post_transactions
from tallyhouse.plans.bank.rates import rate_to, with_quotes
from tallyhouse.plans.bank.tables import HOME_CURRENCY
from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Replace, Write

_DETAIL_COLUMNS = ("successful_count", "failed_count", "failed_details", "updates")
_DEBIT_LEG = -1


def payroll_precheck(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Check whether each payroll batch would be accepted, without posting it.

    Batches are validated independently against the current balance. ``company_key`` is a numeric
    hash key shared by all batches from the same account.
    """
    house = Warehouse(spark, source, store)
    return _parse_batches(house, house.read("payroll_batches").distinct()).select(
        "batch_id",
        _result_code(posts=lit(True)).alias("code"),
        array_size("payments").cast("bigint").alias("payment_count"),
        "required",
        col("available").cast(MONEY),
        hash_key64("company_account_number").alias("company_key"),
    )


def payroll_route(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the destination account and converted amount for each salary payment.

    Among a payee's active accounts, prefer the company's currency, then the lowest account number.
    Funds are not checked and nothing is posted.
    """
    house = Warehouse(spark, source, store)
    batches = materialize(
        _parse_batches(house, house.read("payroll_batches").distinct())
    )
    return _route_payments(house, batches, as_of).select(
        "batch_id",
        "position",
        "iin",
        "amount",
        "outcome",
        "account_number",
        round_to_cents(col("credit")).alias("credit"),
    )


def payroll_details(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Preview the result of each batch without posting it.

    Routed and failed payments are listed in submission order. Each preview is also stored as a
    JSON document.
    """
    house = Warehouse(spark, source, store)
    batches = materialize(
        _parse_batches(house, house.read("payroll_batches").distinct())
    )
    summaries = _summarise_batches(
        batches.filter("refusal IS NULL"), _route_payments(house, batches, as_of)
    )
    preview = documents.document("batch_id", *_DETAIL_COLUMNS).alias("document")
    house.publish(
        {
            "payroll_previews": Replace(
                summaries.select("batch_id", *_DETAIL_COLUMNS, preview)
            )
        }
    )
    return house.read("payroll_previews").drop("document")


def run_payroll(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    debit_paid_only: bool = False,
) -> DataFrame:
    """Post payroll batches in ascending ID order and return the result of each.

    Each batch is posted atomically or rejected. The company is debited the batch total, and any
    amount that could not be delivered is reported as undistributed. With ``debit_paid_only``, the
    balance must still cover the total, but only the delivered amount is debited.
    """
    house = Warehouse(spark, source, store)
    with workspace(spark):
        house.publish(
            payout(house, house.read("payroll_batches"), as_of, debit_paid_only)
        )
    return house.read("payroll_results").select(
        "batch_id",
        "code",
        "successful_count",
        "failed_count",
        "total",
        "company_balance",
    )


def payout(
    house: Warehouse,
    submitted: DataFrame,
    as_of: datetime,
    debit_paid_only: bool = False,
) -> dict[str, Write]:
    """Build the writes for unprocessed batches, carrying balances forward between batches."""
    new_batches = house.unseen(submitted.distinct(), "batch_id", "payroll_results")
    if new_batches is None:
        return {}
    batches = materialize(_parse_batches(house, new_batches))
    payments = materialize(_route_payments(house, batches, as_of))
    charge = col("delivered" if debit_paid_only else "required")
    summaries = materialize(
        _summarise_batches(batches, payments).withColumn("charge", charge)
    )
    routed_payments = payments.filter("outcome = 'routed'")
    legs = materialize(admit_in_order(_build_legs(summaries, routed_payments)))
    results = materialize(_build_batch_results(summaries, legs))

    transactions = _filter_payments_by_batch(
        routed_payments, results, col("code") == "OK"
    ).withColumns(
        {
            "transaction_id": name_based_uuid("salary", "batch_id", "position"),
            "type": lit("salary"),
            "description": lit("Salary payment"),
        }
    )
    movements = legs.filter("accepted").select(
        col("counter").alias("account_id"), "delta"
    )
    audited = post_transactions(
        AuditedWrites(house, "run_payroll", as_of), movements, transactions
    )
    return audited.writes() | {"payroll_results": Append(results)}


def _parse_batches(house: Warehouse, batches: DataFrame) -> DataFrame:
    """Parse ``payments`` and add the company account, batch total and any rejection reason.

    ``payments`` and ``required`` are null if the list is malformed. ``required`` is also null if
    the total overflows 36 digits, which exceeds any account balance.
    """
    require_unique_party_keys(house)
    amount_type = DecimalType(38, 2)

    def parse_payment(element: Column) -> Column:
        amount = documents.member(element, "amount")
        has_amount = documents.is_present(amount)
        is_valid_amount = ~has_amount | documents.matches_type(amount, amount_type)
        return struct(
            documents.member(element, "iin").cast("string").alias("iin"),
            documents.try_cast_variant(amount, amount_type).alias("amount"),
            has_amount.alias("given"),
            (documents.is_object(element) & is_valid_amount).alias("readable"),
        )

    def add_payment(acc: Column, payment: Column) -> Column:
        return when(payment["given"], try_add(acc, payment["amount"])).otherwise(acc)

    company_accounts = house.read("bank_accounts").select(
        col("account_number").alias("company_account_number"),
        col("account_id").alias("from_account_id"),
        col("balance").alias("available"),
        "currency",
        "is_active",
    )
    all_parsed = forall("payments", lambda payment: payment["readable"])
    rejection_reason = (
        when(isnull("from_account_id"), "COMPANY_ACCOUNT_NOT_FOUND")
        .when(~col("is_active"), "COMPANY_ACCOUNT_INACTIVE")
        .when(isnull("payments"), "BAD_PAYMENTS")
    )
    return (
        documents.with_json_array(batches, "payments", "payments")
        .withColumn("payments", transform("payments", parse_payment))
        .withColumn("payments", when(all_parsed, col("payments")))
        .withColumn("required", aggregate("payments", lit(0).cast(TOTAL), add_payment))
        .join(company_accounts, "company_account_number", "left")
        .withColumn("refusal", rejection_reason)
    )


def _payee_accounts(house: Warehouse) -> DataFrame:
    """List each national ID's lowest-numbered active account per currency, sorted by number."""
    account = struct("account_number", "account_id", "currency", "balance")
    candidate_accounts = (
        house.read("bank_accounts")
        .filter("is_active")
        .groupBy("customer_id", "currency")
        .agg(F.min(account).alias("account"))
        .groupBy("customer_id")
        .agg(sort_array(collect_list("account")).alias("choices"))
    )
    customers = house.read("bank_customers").select("customer_id", "iin")
    return customers.join(candidate_accounts, "customer_id", "left")


def _route_payments(house: Warehouse, batches: DataFrame, as_of: datetime) -> DataFrame:
    """Explode valid batches into payments and resolve payee accounts. ``credit`` is unrounded."""
    batch_columns = ("batch_id", "from_account_id", "currency")
    payments = (
        batches.filter("refusal IS NULL")
        .select(*batch_columns, posexplode("payments").alias("position", "payment"))
        .select(*batch_columns, "position", "payment.iin", "payment.amount")
        .withColumn("amount", col("amount").try_cast(MONEY))
    )
    currency_matches = F.filter(
        "choices", lambda account: account["currency"] == col("currency")
    )
    payments_with_account = payments.join(
        _payee_accounts(house), "iin", "left"
    ).withColumn("account", coalesce(get(currency_matches, 0), get("choices", 0)))
    amount = col("amount")
    rate = rate_to(col("account.currency"))
    outcome = (
        when(isnull("customer_id"), "customer_not_found")
        .when(isnull("account"), "no_active_account")
        .when(rate.isNull(), "no_rate")
        .otherwise("routed")
    )
    return with_quotes(payments_with_account, house, as_of).select(
        *payments.columns,
        outcome.alias("outcome"),
        "account.account_number",
        col("account.account_id").alias("to_account_id"),
        col("account.balance").alias("to_opening"),
        rate.alias("exchange_rate"),
        (amount * rate).alias("credit"),
        round_to_cents(amount * rate_to(HOME_CURRENCY))
        .try_cast(MONEY)
        .alias("amount_kzt"),
    )


def _summarise_batches(batches: DataFrame, payments: DataFrame) -> DataFrame:
    """Add payment counts, detail lists and a posting eligibility flag to each batch."""
    is_routed = col("outcome") == "routed"
    failure = struct("iin", col("outcome").alias("reason"))
    success = struct("iin", col("account_number").alias("account"), "amount")
    is_unpostable = is_routed & (isnull("amount_kzt") | (col("amount") < 0))
    batch_details = payments.groupBy("batch_id").agg(
        documents.collect_ordered_list(failure, "position", ~is_routed).alias(
            "failed_details"
        ),
        documents.collect_ordered_list(success, "position", is_routed).alias("updates"),
        total(when(is_routed, col("amount"))).alias("delivered"),
        bool_or(is_unpostable).alias("unbookable"),
    )
    total_in_range = col("required").try_cast(MONEY).isNotNull()
    return (
        batches.drop("payments")
        .join(batch_details, "batch_id", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("failed_details", "updates")}
        )
        .withColumns(
            {
                "successful_count": size("updates").cast("bigint"),
                "failed_count": size("failed_details").cast("bigint"),
                "delivered": coalesce_zero("delivered"),
                "eligible": total_in_range & ~col("unbookable").eqNullSafe(True),
            }
        )
    )


def _filter_payments_by_batch(
    payments: DataFrame, batches: DataFrame, condition: Column
) -> DataFrame:
    """Keep payments whose batch satisfies ``condition``.

    Most batches do, so a Bloom filter anti-join avoids shuffling their payments.
    """
    pass_counts = batches.groupBy("batch_id").agg(count_if(condition).alias("passed"))
    rejected_batches = pass_counts.filter("passed = 0")
    return bloom_anti_join(
        payments.filter("batch_id IS NOT NULL"), rejected_batches, "batch_id"
    )


def _build_legs(summaries: DataFrame, routed_payments: DataFrame) -> DataFrame:
    """Build one company debit leg per batch, followed by payee credit legs in payment order."""
    order_columns = [
        col("batch_id").alias("order_id"),
        col("from_account_id").alias("payer"),
    ]
    company_leg = debit(
        _DEBIT_LEG,
        col("from_account_id"),
        col("available"),
        col("charge").try_cast(MONEY),
    ).withField("needs", greatest("required", "charge"))
    payee_leg = credit(
        col("position"), col("to_account_id"), col("to_opening"), col("credit")
    )
    debits = summaries.filter("refusal IS NULL").select(
        *order_columns, "eligible", company_leg.alias("leg")
    )
    credits = _filter_payments_by_batch(
        routed_payments, summaries, col("eligible")
    ).select(*order_columns, lit(True).alias("eligible"), payee_leg.alias("leg"))
    return debits.unionByName(credits).select("order_id", "payer", "eligible", "leg.*")


def _build_batch_results(summaries: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each batch's result code, with totals and details for posted batches.

    The company account may also be one of the payees.
    """
    join_keys = ["batch_id", "from_account_id"]
    legs = legs.withColumnsRenamed(
        {"order_id": "batch_id", "counter": "from_account_id"}
    )
    company_legs, _ = split_by_bloom_filter(legs, summaries, join_keys)
    company_movements = company_legs.groupBy(join_keys).agg(
        bool_and("accepted").alias("accepted"),
        min_by("level", "leg").alias("available"),
        F.sum("delta").alias("moved"),
    )
    result_columns = {
        **{name: col(name) for name in _DETAIL_COLUMNS},
        "total": col("required").try_cast(MONEY),
        "undistributed_amount": try_subtract("charge", "delivered"),
        "company_balance": (col("available") + col("moved")).cast(MONEY),
    }
    return (
        summaries.drop("available")
        .join(company_movements, join_keys, "left")
        .withColumn("code", _result_code(posts=col("accepted")))
        .select(
            "batch_id",
            "code",
            "required",
            "available",
            *[
                when(col("code") == "OK", value).alias(name)
                for name, value in result_columns.items()
            ],
        )
    )


def _result_code(posts: Column) -> Column:
    insufficient_funds = isnull("required") | (col("available") < col("required"))
    return coalesce(
        "refusal",
        when(insufficient_funds, "INSUFFICIENT_COMPANY_FUNDS")
        .when(posts, "OK")
        .otherwise("BATCH_APPLY_FAILED"),
    )
