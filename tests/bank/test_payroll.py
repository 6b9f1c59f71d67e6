import json

import pytest

from tallyhouse.plans.bank.payroll import payroll_details, payroll_precheck, run_payroll
from tests.support.rows import account, payroll_batch, customer, rate
from tests.support.world import by_key, records

OUTCOME_COLUMNS = (
    "code",
    "successful_count",
    "failed_count",
    "total",
    "company_balance",
)


@pytest.fixture
def bank(world):
    return world.add(
        bank_customers=[
            customer("firm", 1),
            customer("bo", status="frozen"),
            customer("cy"),
        ],
        bank_accounts=[
            account("FIRM", "firm", 500_000),
            account("BO-0", "bo", currency="EUR"),
            account("BO-1", "bo", is_active=False),
            account("BO-2", "bo", 150_000),
            account("BO-3", "bo"),
            account("CY", "cy", currency="USD"),
        ],
        exchange_rates=[rate("USD", "KZT", 470)],
    )


@pytest.mark.parametrize(
    ("debit_paid_only", "left", "undistributed"),
    [(False, 475_000, 15_000), (True, 490_000, 0)],
)
def test_balances_reconcile_when_a_payment_fails(
    bank, debit_paid_only, left, undistributed
):
    bank.add(
        payroll_batches=[payroll_batch(1, "FIRM", [("bo", 10_000), ("cy", 15_000)])]
    )
    outcomes = bank.run(run_payroll, debit_paid_only=debit_paid_only)

    assert by_key(outcomes, "batch_id", *OUTCOME_COLUMNS) == {
        1: ("OK", 1, 1, 25_000, left)
    }
    balances = by_key(bank.read("bank_accounts"), "account_number", "balance")
    assert (balances["FIRM"], balances["BO-2"]) == (left, 160_000)
    (result,) = records(bank.read("payroll_results"))
    assert result["undistributed_amount"] == undistributed
    assert 500_000 - balances["FIRM"] == balances["BO-2"] - 150_000 + undistributed
    assert sum(balances.values()) + undistributed == 650_000
    assert result["failed_details"] == [{"iin": "iin-cy", "reason": "no_rate"}]
    ledger = by_key(
        bank.read("bank_transactions"),
        "to_account_id",
        "type",
        "amount_kzt",
        "description",
    )
    assert ledger == {"bo-2": ("salary", 10_000, "Salary payment")}
    assert bank.read("audit_log").count() == 3


def test_failed_negative_payment_cannot_overdraw_company_account(bank):
    bank.add(
        payroll_batches=[
            payroll_batch(1, "FIRM", [("bo", 600_000), ("nobody", -600_000)])
        ]
    )
    outcomes = bank.run(run_payroll, debit_paid_only=True)
    assert by_key(outcomes, "batch_id", "code") == {1: "BATCH_APPLY_FAILED"}


def test_decimal_overflow_is_reported_as_insufficient_funds(bank):
    bank.add(
        payroll_batches=[
            payroll_batch(1, "FIRM", '[{"iin": "iin-bo", "amount": 1e400}]')
        ]
    )
    for job in (payroll_precheck, run_payroll):
        assert by_key(bank.run(job), "batch_id", "code") == {
            1: "INSUFFICIENT_COMPANY_FUNDS"
        }


def test_preview_json_preserves_null_fields(bank):
    bank.add(
        payroll_batches=[
            payroll_batch(1, "FIRM", '[{"iin": "x", "iin": "iin-bo"}, {"amount": 1}]')
        ]
    )
    bank.run(payroll_details)
    (preview,) = records(bank.read("payroll_previews"))
    assert json.loads(preview["document"]) == {
        "batch_id": 1,
        "successful_count": 1,
        "failed_count": 1,
        "failed_details": [{"iin": None, "reason": "customer_not_found"}],
        "updates": [{"iin": "iin-bo", "account": "BO-2", "amount": None}],
    }
