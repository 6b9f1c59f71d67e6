"""Check that jobs that modify tables are idempotent when rerun against the same store."""

import pytest

from tallyhouse.catalog import jobs
from tests.support.awkward import generate_edge_case_tables
from tests.support.parallel import run_cases_concurrently, selected_cases
from tests.support.world import World

CHANGING_JOBS = [
    "close_banking_day",
    "apply_employee_corrections",
    "archive_inactive_employees",
    "audit_row_changes",
    "clean_incomplete_employees",
    "customer_history",
    "delete_customers_cascade",
    "delete_ended_projects",
    "delete_unstaffed_departments",
    "extend_staffed_projects",
    "high_budget_projects",
    "hire_employees",
    "hire_if_absent",
    "load_accounts",
    "load_customers",
    "load_shop_orders",
    "load_transactions_atomic",
    "maintain_workforce",
    "merge_customer_changes",
    "merge_transaction_status",
    "open_customer_accounts",
    "post_pending_transfers",
    "raise_and_promote",
    "raise_by_department_budget",
    "rebudget_departments",
    "run_payroll",
    "settle_transfers",
    "write_through_it_view",
]


@pytest.fixture(scope="module")
def snapshots(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=3)
    base_dir = tmp_path_factory.mktemp("reruns")

    def run_twice(job_name: str) -> list[dict]:
        world = World(spark, base_dir / job_name).add(**tables)
        run_snapshots = []
        for _ in range(2):
            world.run(jobs()[job_name])
            run_snapshots.append(world.snapshot())
        return run_snapshots

    return run_cases_concurrently(
        run_twice, [case["job"] for case in selected_cases(request)]
    )


@pytest.mark.parametrize("job", CHANGING_JOBS)
def test_job_is_idempotent(snapshots, job):
    first, second = snapshots[job].result()
    assert first and second == first


@pytest.mark.parametrize("job", ["close_banking_day"])
def test_tables_satisfy_constraints_after_loading_dirty_feeds(snapshots, job):
    _, snapshot = snapshots[job].result()

    def get_values(table: str, column: str) -> list:
        return [dict(row)[column] for row in snapshot[table].elements()]

    unique_keys = {
        "bank_customers": "iin",
        "bank_accounts": "account_number",
        "audit_log": "log_id",
    }
    for table, key_col in (
        unique_keys | {"bank_transactions": "transaction_id"}
    ).items():
        assert len(set(get_values(table, key_col)) - {None}) == snapshot[table].total()
    owner_ids = get_values("bank_accounts", "customer_id")
    account_ids = get_values("bank_accounts", "account_id")
    assert set(owner_ids) <= set(get_values("bank_customers", "customer_id"))
    for account_col in ("from_account_id", "to_account_id"):
        assert set(get_values("bank_transactions", account_col)) <= {None, *account_ids}
    assert None not in get_values("bank_accounts", "balance")
    assert min(get_values("exchange_rates", "rate")) > 0
