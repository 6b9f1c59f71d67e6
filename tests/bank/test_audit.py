import pytest

from tallyhouse.operators import joins
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.plans.bank import payroll, transfers
from tallyhouse.plans.bank.audit import rebuild_from_log
from tallyhouse.plans.bank.bulk_writes import BULK_JOBS, audit_bulk_writes
from tallyhouse.plans.bank.history import customer_history
from tallyhouse.plans.bank.integrity import check_bank_integrity
from tallyhouse.plans.bank.merges import merge_customer_changes
from tallyhouse.plans.bank.postings import post_pending_transfers
from tallyhouse.plans.bank.row_writes import audit_row_changes
from tests.support.awkward import generate_edge_case_tables
from tests.support.one_by_one import BANK_TABLE_NAMES
from tests.support.plans import record_writes, count_scans
from tests.support.rows import (
    account,
    at,
    payroll_batch,
    change,
    customer,
    request,
    transaction,
)
from tests.support.world import bag, by_key, records


def test_bulk_audit_log_rebuilds_tables_and_is_idempotent(world):
    deposit = {"amount": 7, "currency": "KZT", "type": "deposit"}
    world.add(
        row_changes=[change(1_000, "bank_transactions", "INSERT", "good", deposit)]
    )
    summary = records(
        world.add(**generate_edge_case_tables(seed=5)).run(audit_bulk_writes)
    )
    assert {row["job"] for row in summary} == BULK_JOBS.keys()
    for table in BANK_TABLE_NAMES:
        assert bag(rebuild_from_log(world.open(), table)) == bag(world.read(table))

    audit_log = by_key(world.read("audit_log"), "log_id")
    assert bag(world.run(audit_bulk_writes)) == bag(summary)
    assert by_key(world.read("audit_log"), "log_id") == audit_log


def test_integrity_check_scans_changed_table_once_for_lookup_and_once_for_copy(
    world, monkeypatch
):
    world.add(
        bank_transactions=[transaction(name, None, None) for name in "ab"],
        row_changes=[change(1, "bank_transactions", "UPDATE", "a", {"amount": -1})],
    )
    written_dfs = record_writes(monkeypatch)
    violations = world.run(check_bank_integrity)
    assert by_key(violations, "record_id", "rule") == {"a": "amount_not_negative"}
    assert count_scans("bank_transactions", *written_dfs) == 2


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_row_changes_preserve_unrelated_rows_at_any_filter_size(
    world, monkeypatch, words
):
    def make_change(
        change_id: int, action: str, record_id: str | None, values=None
    ) -> dict:
        return change(change_id, "bank_transactions", action, record_id, values)

    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    ids = [None, None, "twice", "twice", *map(str, range(40))]
    others = [
        transaction(key, None, None, created_at=at(days=n % 3))
        for n, key in enumerate(ids)
    ]
    world.add(
        bank_transactions=[*others, transaction("undated", None, None, created_at=None)]
    )
    original_rows = bag(world.read("bank_transactions"))

    unmatched = [make_change(n, "DELETE", f"absent {n}") for n in range(10, 70)]
    invalid = [make_change(1, "DELETE", None), make_change(2, "UPDATE", "0", "{")]
    world.add(
        bank_transactions=[transaction(name, None, None) for name in ("a", "a", "b")],
        row_changes=[*invalid, make_change(3, "DELETE", "a"), *unmatched[:30]],
    ).run(audit_row_changes)
    world.add(row_changes=[make_change(4, "DELETE", "b"), *unmatched[30:]]).run(
        audit_row_changes
    )

    assert bag(world.read("bank_transactions")) == original_rows
    assert by_key(world.read("audit_log"), "change_id", "record_id") == {3: "a", 4: "b"}
    assert by_key(world.read("skipped_row_changes"), "change_id", "reason") == {
        1: "no_record_id",
        2: "malformed",
        **dict.fromkeys(range(10, 70), "record_not_found"),
    }
    history_ids = {
        row["record_id"] for row in records(world.read("bank_transactions_history"))
    }
    assert history_ids.isdisjoint(ids)


def test_late_change_does_not_overwrite_newer_changes_or_postings(world):
    world.add(
        bank_accounts=[account("A", "ann", 100), account("B", "bo")],
        bank_transactions=[transaction("t", "a", "b", 30, status="pending")],
        row_changes=[change(9, "bank_accounts", "UPDATE", "a", {"is_active": False})],
    )
    for job in (audit_row_changes, post_pending_transfers):
        world.run(job)
    late = change(
        3, "bank_accounts", "UPDATE", "a", {"is_active": True, "account_number": "X"}
    )
    world.add(row_changes=[late]).run(audit_row_changes)

    accounts = by_key(
        world.read("bank_accounts"), "account_number", "balance", "is_active"
    )
    assert accounts == {"X": (70, False), "B": (30, True)}
    assert bag(rebuild_from_log(world.open(), "bank_accounts")) == bag(
        world.read("bank_accounts")
    )


def test_duplicate_national_id_blocks_payroll(world):
    world.add(
        bank_customers=[customer(name) for name in ("firm", "ann", "bo")],
        bank_accounts=[
            account("FIRM", "firm", 100),
            account("ANN", "ann"),
            account("BO", "bo"),
        ],
        row_changes=[change(1, "bank_customers", "UPDATE", "bo", {"iin": "iin-ann"})],
        payroll_batches=[payroll_batch(1, "FIRM", [("ann", 100)])],
    ).run(merge_customer_changes)
    for job in (payroll.run_payroll, payroll.payroll_route, payroll.payroll_details):
        with pytest.raises(ConstraintError, match="iin-ann"):
            world.run(job)
    assert world.open().version == 1

    violations = world.run(check_bank_integrity, as_stored=True)
    assert by_key(violations, "record_id", "rule") == {
        "ann": "unique_iin",
        "bo": "unique_iin",
    }
    counts = by_key(world.read("integrity_summary"), "rule", "violations")
    assert (len(counts), sum(counts.values()), counts["unique_iin"]) == (11, 2, 2)
    assert world.open().write_count("bank_customers") == 1


def test_duplicate_account_number_blocks_settlement(world):
    world.add(
        bank_customers=[customer("ann")],
        bank_accounts=[
            account("A", "ann", 9),
            *[account("B", "ann", account_id=n) for n in "xy"],
        ],
        transfer_requests=[request(1, "A", "B", 9)],
    )
    with pytest.raises(ConstraintError, match="account_number"):
        world.run(transfers.settle_transfers)
    assert world.open().version == 0


def test_scd2_versions_reflect_tracked_columns_and_do_not_overlap(world):
    def make_change(change_id: int, action: str, hour: int | None, **values) -> dict:
        changed_at = None if hour is None else at(hours=hour)
        return change(
            change_id, "bank_customers", action, "ann", values, changed_at=changed_at
        )

    feed = [
        make_change(1, "UPDATE", 3, full_name="Ann B", status="active"),
        make_change(2, "UPDATE", 1, status="blocked"),
        make_change(3, "DELETE", None),
        make_change(4, "UPDATE", 9, status="frozen"),
        make_change(5, "INSERT", 5),
    ]
    world.add(bank_customers=[customer("ann")], row_changes=feed[2:]).run(
        customer_history
    )
    history = world.add(bank_customers=[customer("bo", 7)], row_changes=feed).run(
        customer_history
    )
    assert sorted(tuple(row.values()) for row in records(history)) == [
        ("ann", 1, "active", None, None, 2, None, at(hours=3), False),
        ("ann", 2, "blocked", None, 2, 3, at(hours=3), at(hours=3), False),
        ("ann", 3, "active", 500_000, 5, None, at(hours=5), None, True),
        ("bo", 1, "active", 7, None, None, None, None, True),
    ]
