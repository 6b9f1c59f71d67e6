import json
from collections import Counter

import pytest

from tallyhouse.plans.bank.transfers import settle_transfers, validate_transfers
from tests.support.rows import account, customer, money, rate, request, transaction
from tests.support.world import by_key, records

OUTCOME_COLUMNS = ("code", "amount_kzt", "from_balance", "to_balance")


@pytest.fixture
def bank(world):
    return world.add(
        bank_customers=[customer("ann", 1_000_000), customer("bo", 500_000)],
        bank_accounts=[
            account("ANN", "ann", 500_000),
            account("ANN-USD", "ann", 2_000, "USD"),
            account("BO-EUR", "bo", 1_000, "EUR"),
            account("BO", "bo", 150_000),
            account("OVERDRAWN", "bo", -10, "USD"),
        ],
        exchange_rates=[
            rate("USD", "KZT", 470),
            rate("EUR", "KZT", 510),
            rate("USD", "EUR", "0.92"),
            rate("EUR", "USD", "1.087"),
        ],
    )


def test_rejections_consume_no_funds_or_limit_and_credits_fund_later_requests(bank):
    bank.add(
        transfer_requests=[
            request(1, "BO", "ANN", 100_000),
            request(2, "BO", "ANN", 100_000),
            request(3, "BO", "ANN", 50_000),
            request(4, "ANN", "BO", 650_000),
            request(5, "BO", "ANN", "350000.01"),
            request(6, "BO", "BO", 350_000),
        ]
    )
    assert by_key(bank.run(settle_transfers), "request_id", *OUTCOME_COLUMNS) == {
        1: ("OK", 100_000, 50_000, 600_000),
        2: ("INSUFFICIENT_FUNDS", None, None, None),
        3: ("OK", 50_000, 0, 650_000),
        4: ("OK", 650_000, 0, 650_000),
        5: ("DAILY_LIMIT_EXCEEDED", None, None, None),
        6: ("OK", 350_000, 650_000, 650_000),
    }


def test_new_balance_rounds_half_away_from_zero(bank):
    bank.add(
        transfer_requests=[request(n, "ANN-USD", "OVERDRAWN", 5, "EUR") for n in (1, 2)]
    )
    assert by_key(bank.run(settle_transfers), "request_id", *OUTCOME_COLUMNS) == {
        1: ("OK", 2_550, money("1994.57"), money("-4.57")),
        2: ("OK", 2_550, money("1989.14"), money("0.87")),
    }


def test_settlement_writes_balances_ledger_receipts_and_audit(bank):
    bank.add(
        transfer_requests=[
            request(1, "ANN-USD", "BO-EUR", 10, "USD"),
            request(2, "BO", "ANN", 2e5),
        ],
        bank_transactions=[transaction("earlier", "bo", None, 7)],
    )
    bank.run(settle_transfers)

    balances = by_key(bank.read("bank_accounts"), "account_number", "balance")
    assert (balances["ANN-USD"], balances["BO-EUR"], len(balances)) == (
        1_990,
        money("1009.2"),
        5,
    )
    (receipt,) = records(bank.read("transfer_receipts"))
    ledger_columns = (
        "amount",
        "currency",
        "exchange_rate",
        "amount_kzt",
        "status",
        "description",
    )
    assert by_key(
        bank.read("bank_transactions"), "transaction_id", *ledger_columns
    ) == {
        "earlier": (7, "KZT", None, 7, "completed", None),
        receipt["transaction_id"]: (
            10,
            "USD",
            money("0.92"),
            4_700,
            "completed",
            "request 1",
        ),
    }

    audit_log = {row["record_id"]: row for row in records(bank.read("audit_log"))}
    assert Counter(row["action"] for row in audit_log.values()) == {
        "UPDATE": 2,
        "INSERT": 1,
        "ERROR": 1,
    }
    assert json.loads(audit_log["ann-usd"]["old_values"])["balance"] == 2_000
    assert json.loads(audit_log["ann-usd"]["new_values"])["balance"] == 1_990
    error_context = json.loads(audit_log[None]["new_values"])
    assert (error_context["reason"], error_context["available"]) == (
        "INSUFFICIENT_FUNDS",
        150_000,
    )


def test_rerun_settles_only_new_requests_against_remaining_daily_limit(bank):
    bank.add(
        transfer_requests=[
            request(1, "BO", "BO", 150_000),
            request(2, "ANN", "BO", 300_000),
        ]
    )
    bank.run(settle_transfers)
    bank.add(
        transfer_requests=[
            request(2, "ANN", "BO", 300_000),
            request(3, "BO", "ANN", 350_001),
        ]
    )
    bank.add(transfer_requests=[request(4, "BO", "ANN", 350_000)])

    assert by_key(bank.run(settle_transfers), "request_id", "code", "from_balance") == {
        1: ("OK", 150_000),
        2: ("OK", 200_000),
        3: ("DAILY_LIMIT_EXCEEDED", None),
        4: ("OK", 100_000),
    }
    assert len(by_key(bank.read("bank_transactions"), "transaction_id")) == 3
    assert len(by_key(bank.read("audit_log"), "log_id")) == 8


def test_dry_run_validates_requests_independently_and_writes_only_audit_log(bank):
    bank.add(
        transfer_requests=[
            request(1, "BO", "ANN", 150_000),
            request(2, "BO", "ANN", 150_000),
            request(3, "ANN", "BO", 0),
            request(4, "ANN-USD", "ANN", 100),
            request(5, "ANN", "BO-EUR", 999_999_999),
            request(6, "ANN", "ANN-USD", 5_000),
        ]
    )
    bank.run(validate_transfers)
    assert by_key(bank.run(validate_transfers), "request_id", "code") == {
        1: "OK",
        2: "OK",
        3: "INVALID_AMOUNT",
        4: "NO_RATE",
        5: "DAILY_LIMIT_EXCEEDED",
        6: "TRANSFER_FAILED",
    }
    assert bank.open().stored_tables == ["audit_log"]
    assert bank.read("audit_log").count() == 4
