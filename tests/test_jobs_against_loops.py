"""The order-dependent jobs must agree with loops that take one row at a time."""

from collections import Counter, defaultdict

import pytest

from tallyhouse import Warehouse
from tallyhouse.plans.bank.history import TRACKED_COLUMNS, customer_history
from tallyhouse.plans.bank.integrity import check_bank_integrity
from tallyhouse.plans.bank.loads import CUSTOMER_FIELDS
from tallyhouse.plans.bank.merges import merge_customer_changes
from tallyhouse.plans.bank.payroll import run_payroll
from tallyhouse.plans.bank.row_writes import audit_row_changes
from tallyhouse.plans.bank.tables import BANK_TABLES
from tallyhouse.plans.bank.transfers import settle_transfers
from tests.support import one_by_one
from tests.support.parallel import run_cases_concurrently
from tests.support.plans import shrink_partitions
from tests.support.world import bag, by_key, records

JOBS = [
    settle_transfers,
    run_payroll,
    audit_row_changes,
    merge_customer_changes,
    check_bank_integrity,
    customer_history,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def finished(request, spark, tmp_path_factory):
    """Each job's warehouse and result. The awkward tables are cut into many slices and blocks."""
    source = request.getfixturevalue(f"{request.param}_source")
    folder = tmp_path_factory.mktemp("loops")

    def run(job):
        store = str(folder / job.__name__)
        result = job(spark, source, store)
        return Warehouse(spark, source, store), result

    with pytest.MonkeyPatch.context() as monkeypatch:
        if request.param == "awkward":
            shrink_partitions(monkeypatch)
        futures = run_cases_concurrently(run, JOBS)
    return lambda job: futures[job].result()


def test_transfers(finished):
    house, outcomes = finished(settle_transfers)
    teller = one_by_one.ReferenceBank(house.source)
    expected = teller.settle(records(house.read("transfer_requests")))

    assert by_key(outcomes, *outcomes.columns) == expected
    assert (
        by_key(house.read("bank_accounts"), "account_number", "balance")
        == teller.balances
    )
    assert len({code for code, *_ in expected.values()}) == 11


def test_payroll(finished):
    house, outcomes = finished(run_payroll)
    teller = one_by_one.ReferenceBank(house.source)
    expected = teller.pay(records(house.read("payroll_batches")))

    assert by_key(outcomes, *outcomes.columns) == expected
    assert (
        by_key(house.read("bank_accounts"), "account_number", "balance")
        == teller.balances
    )
    assert len({code for code, *_ in expected.values()}) == 6


def test_audited_writes(finished):
    house, result = finished(audit_row_changes)
    log = records(result)
    for table in one_by_one.BANK_TABLE_NAMES:
        final, images = one_by_one.replay(house.source, table)
        assert bag(house.read(table)) == bag(list(final.values()))

        entries = {row["change_id"]: row for row in log if row["table_name"] == table}
        assert entries.keys() == images.keys()
        for number, (old, new) in images.items():
            entry = entries[number]
            assert one_by_one.parse_row_image(entry["old_values"], table) == old
            assert one_by_one.parse_row_image(entry["new_values"], table) == new
            differing = (
                old
                and new
                and ",".join(sorted(key for key in old if old[key] != new[key]))
            )
            assert entry["changed_columns"] == differing

    sent = (
        house.read("row_changes").filter("table_name != 'employees'").distinct().count()
    )
    assert len(log) + house.read("skipped_row_changes").count() == sent


def test_merged_customers(finished):
    house, merged = finished(merge_customer_changes)
    final, images = one_by_one.replay(house.source, "bank_customers", CUSTOMER_FIELDS)
    applied = Counter((old or new)["customer_id"] for old, new in images.values())
    assert by_key(merged, "customer_id", *CUSTOMER_FIELDS, "applied_changes") == {
        key: (*[row[name] for name in CUSTOMER_FIELDS], applied[key])
        for key, row in final.items()
    }


def test_customer_versions(finished):
    house, history = finished(customer_history)
    times = {
        row["change_id"]: row["changed_at"]
        for row in records(house.read("row_changes"))
    }
    _, images = one_by_one.replay(house.source, "bank_customers", CUSTOMER_FIELDS)
    given = [(None, (None, row)) for row in records(house.read("bank_customers"))]
    versions, clocks = defaultdict(list), {}
    for number, (old, new) in [*given, *images.items()]:
        key = (old or new)["customer_id"]
        now = clocks[key] = max(
            filter(None, [clocks.get(key), times.get(number)]), default=None
        )
        before, after = (
            row and {name: row[name] for name in TRACKED_COLUMNS} for row in (old, new)
        )
        if old and before != after:
            versions[key][-1] |= {
                "to_change_id": number,
                "valid_to": now,
                "is_current": False,
            }
        if new and before != after:
            start = {
                "from_change_id": number,
                "valid_from": now,
                "version": len(versions[key]) + 1,
            }
            no_end = {"to_change_id": None, "valid_to": None, "is_current": True}
            versions[key].append({"customer_id": key} | after | start | no_end)
    assert bag(history) == bag([row for own in versions.values() for row in own])


def test_broken_rules(finished):
    house, found = finished(check_bank_integrity)
    tables = {
        name: one_by_one.replay(house.source, name)[0]
        for name in one_by_one.BANK_TABLE_NAMES
    }
    accounts = tables["bank_accounts"]
    customers = tables["bank_customers"]

    def held_once(rows: dict, column: str):
        holders = Counter(row[column] for row in rows.values())
        return lambda value: holders[value] == 1

    def among(words: str):
        return words.split().__contains__

    rules = {
        "bank_customers": {"unique_iin": ("iin", held_once(customers, "iin"))},
        "bank_accounts": {
            "unique_account_number": (
                "account_number",
                held_once(accounts, "account_number"),
            ),
            "account_currency": ("currency", among("KZT USD EUR RUB")),
            "customer_exists": ("customer_id", customers.get),
        },
        "exchange_rates": {"rate_positive": ("rate", lambda rate: rate > 0)},
        "bank_transactions": {
            "amount_not_negative": ("amount", lambda amount: amount >= 0),
            "transaction_type": ("type", among("transfer deposit withdrawal salary")),
            "transaction_status": (
                "status",
                among("pending completed failed reversed"),
            ),
            "from_account_exists": ("from_account_id", accounts.get),
            "to_account_exists": ("to_account_id", accounts.get),
        },
    }
    expected = Counter()
    for table, rows in tables.items():
        for key, row in rows.items():
            lacks_a_value = any(
                row[name] is None for name in BANK_TABLES[table].required
            )
            expected[table, key, "required"] += lacks_a_value
            for rule, (column, holds) in rules[table].items():
                expected[table, key, rule] += row[column] is not None and not holds(
                    row[column]
                )
    assert Counter(row[:3] for row in found.collect()) == +expected
