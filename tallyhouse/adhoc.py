"""Ad hoc Spark SQL queries against a warehouse."""

import re
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.functions.money import RATE, TOTAL
from tallyhouse.plans.bank.ledger import turnover_today
from tallyhouse.plans.bank.rates import current_rates
from tallyhouse.sources.warehouse import Warehouse

_CURRENT_RATE_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION current_rate(sold STRING, bought STRING) RETURNS {RATE}
    RETURN IF(sold = bought, 1, (
        SELECT max(rate) FROM current_rates WHERE from_currency = sold AND to_currency = bought))
"""
_TURNOVER_TODAY_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION turnover_today(account STRING) RETURNS {TOTAL}
    RETURN coalesce((SELECT max(turnover_kzt) FROM turnovers_today WHERE account_id = account), 0)
"""


def run_query(
    warehouse: Warehouse, query: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run a SQL query that can reference input tables, stored tables and published views by name.

    If the bank tables exist, the query can also call ``current_rate(from, to)`` (null when no rate
    is available) and ``turnover_today(account_id)``. Spark rewrites both as joins.
    """
    tables = warehouse.readable_tables()
    # Some views are expensive to set up, so register only the names that appear in the query.
    query_tokens = set(re.findall(r"\w+", query.lower()))
    for name in (
        name for name in (*tables, *warehouse.views) if name.lower() in query_tokens
    ):
        view = warehouse.views.get(name)
        df = view.evaluate(warehouse, as_of) if view else warehouse.read(name)
        df.createOrReplaceTempView(name)
    if "exchange_rates" in tables:
        current_rates(warehouse, as_of).createOrReplaceTempView("current_rates")
        warehouse.spark.sql(_CURRENT_RATE_DDL)
    if "bank_transactions" in tables:
        turnover_today(warehouse, as_of).createOrReplaceTempView("turnovers_today")
        warehouse.spark.sql(_TURNOVER_TODAY_DDL)
    return warehouse.spark.sql(query)
