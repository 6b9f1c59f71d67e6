"""Tests for the bank reports, using small inputs and hand-computed expected results."""

from collections import Counter

import pytest

from tallyhouse.plans.bank.fraud import fraud_flag_counts, suspicious_activity
from tallyhouse.plans.bank.postings import post_pending_transfers
from tallyhouse.plans.bank.reports import customer_balance_summary
from tests.support.plans import record_writes, count_scans
from tests.support.rows import account, at, customer, money, rate, transaction
from tests.support.world import by_key, records


def test_balance_summary_ranks_account_rows_and_rounds_totals_once(world):
    world.add(
        bank_customers=[customer("ann", 0), customer("bo", 3)],
        bank_accounts=[
            *[account(f"A{n}", "ann", "0.01", "RUB") for n in range(3)],
            account("B", "bo", "0.10"),
            account("SHUT", "bo", 999, is_active=False),
        ],
        exchange_rates=[rate("RUB", "KZT", "5.5", valid_from=at(days=30))],
        bank_transactions=[transaction("t", "shut", None, 2)],
    )
    metric_columns = (
        "balance_kzt",
        "total_balance_kzt",
        "daily_limit_util_pct",
        "balance_rank",
    )
    assert by_key(
        world.run(customer_balance_summary), "account_number", *metric_columns
    ) == {
        **dict.fromkeys(["A0", "A1", "A2"], (money("0.06"), money("0.17"), None, 1)),
        "B": (money("0.1"), money("0.1"), money("66.67"), 4),
    }


def test_balance_summary_fails_on_missing_exchange_rate(world):
    world.add(
        bank_customers=[customer("ann")],
        bank_accounts=[account("A", "ann", currency="USD")],
        exchange_rates=[
            rate("KZT", "USD", "0.002"),
            rate("USD", "KZT", 470, valid_to=at()),
        ],
    )
    with pytest.raises(Exception, match="No exchange rate from USD to KZT"):
        world.run(customer_balance_summary)


def test_fraud_rule_thresholds_are_exclusive(world):
    def make_txns(payer: str, *offsets: int, kzt=1) -> list[dict]:
        return [
            transaction(f"{payer}{n}", payer, None, kzt, created_at=at(seconds=offset))
            for n, offset in enumerate(offsets)
        ]

    normal = (
        make_txns("a", 0, kzt=5_000_000)
        + make_txns("b", *range(0, 600, 60))
        + make_txns("c", 0, 0)
    )
    suspicious = (
        make_txns("x", 0, kzt="5000000.01")
        + make_txns("y", *range(0, 660, 60))
        + make_txns("z", 0, 20, 40)
    )
    flags = records(
        world.add(bank_transactions=normal + suspicious).run(suspicious_activity)
    )
    assert Counter((row["from_account_id"], row["reason"]) for row in flags) == {
        ("x", "big_amount"): 1,
        ("y", "many_in_hour"): 1,
        ("z", "rapid_seq"): 3,
    }


def test_only_transfers_with_both_rates_are_posted_and_completed(world):
    world.add(
        bank_accounts=[account("A", "ann", 0, "USD"), account("B", "bo", 0, "USD")],
        exchange_rates=[rate("EUR", "USD", "1.087")],
        bank_transactions=[
            transaction(currency, "a", "b", 5, currency=currency, status="pending")
            for currency in ("EUR", "GBP")
        ],
    ).run(post_pending_transfers)

    balances = by_key(world.read("bank_accounts"), "account_id", "balance")
    assert balances == {"a": money("-5.43"), "b": money("5.44")}
    statuses = by_key(world.read("bank_transactions"), "currency", "status")
    assert statuses == {"EUR": "completed", "GBP": "pending"}


def test_rapid_sequence_across_hour_boundary_is_counted_without_duplicates(world):
    offsets = {"lone": -7_200, "first": -20, "second": -10, "third": 5, "late": 3_000}
    ledger = [
        transaction(name, "a", "b", created_at=at(seconds=s))
        for name, s in offsets.items()
    ]
    ledger += [
        transaction(f"c{s}", "c", "b", created_at=at(seconds=s)) for s in (-59, 0)
    ]
    flags = fraud_flag_counts(world.add(bank_transactions=ledger).open())
    assert by_key(flags, "transaction_id", "times") == {
        "second": 1,
        "third": 2,
        "c0": 1,
    }


def test_fraud_flags_handle_nulls_and_duplicates_in_three_ledger_scans(
    world, monkeypatch
):
    large_amount = 6_000_000
    world.add(
        bank_transactions=[
            transaction("lone", "a", None, large_amount),
            transaction("unknown", None, None, large_amount, created_at=None),
            transaction("first", "b", None, created_at=at(seconds=-10)),
            *[transaction("twice", "b", None, large_amount, created_at=at(seconds=10))]
            * 2,
            transaction("unvalued", "b", None, None, created_at=at(seconds=20)),
            transaction("late", "c", None, created_at=at(seconds=-10)),
            *[
                transaction(f"undated {n}", None, None, created_at=None)
                for n in range(10)
            ],
        ]
    )
    written_dfs = record_writes(monkeypatch)
    flags = fraud_flag_counts(world.open())
    assert Counter(
        map(tuple, flags.select("reason", "transaction_id", "times").collect())
    ) == {
        ("big_amount", "lone", 1): 1,
        ("big_amount", "unknown", 1): 1,
        ("big_amount", "twice", 1): 2,
        ("rapid_seq", "twice", 1): 2,
        ("rapid_seq", "unvalued", 3): 1,
        ("many_in_hour", None, 1): 1,
    }
    assert count_scans("bank_transactions", *written_dfs, flags) == 3
