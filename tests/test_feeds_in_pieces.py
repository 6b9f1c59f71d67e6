"""Processing a feed in out-of-order batches must produce the same state as a single full run."""

import pytest

from tallyhouse.catalog import jobs
from tallyhouse.plans.bank.audit import rebuild_from_log
from tests.support.awkward import generate_edge_case_tables
from tests.support.one_by_one import BANK_TABLE_NAMES
from tests.support.parallel import run_cases_concurrently, selected_cases
from tests.support.world import World, bag

COMPARED_TABLES = {
    "audit_row_changes": [*BANK_TABLE_NAMES, "skipped_row_changes"],
    "merge_customer_changes": ["bank_customers", "skipped_customer_changes"],
    "load_transactions_atomic": ["bank_transactions", "bank_transactions_quarantine"],
    "customer_history": ["customer_history"],
    "write_through_it_view": [],
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Return futures of (test environment, final result), keyed by (job, number of batches)."""
    tables = generate_edge_case_tables(seed=4)
    base_dir = tmp_path_factory.mktemp("pieces")
    feed = tables.pop("row_changes")

    def run_case(case: tuple[str, int]):
        job, num_batches = case
        world = World(spark, base_dir / f"{job}-{num_batches}").add(**tables)
        for batch_index in range(num_batches):
            result = world.add(row_changes=feed[batch_index::num_batches]).run(
                jobs()[job]
            )
        return world, result

    return run_cases_concurrently(
        run_case, [(case["job"], n) for n in (3, 1) for case in selected_cases(request)]
    )


@pytest.mark.parametrize(
    "job", [job for job, tables in COMPARED_TABLES.items() if tables]
)
def test_incremental_runs_match_full_run(runs, job):
    (full, expected_df), (incremental, actual_df) = (
        runs[job, 1].result(),
        runs[job, 3].result(),
    )
    assert bag(actual_df) == bag(expected_df)
    for table in COMPARED_TABLES[job]:
        assert bag(incremental.read(table)) == bag(full.read(table))
        if table in BANK_TABLE_NAMES:
            assert bag(rebuild_from_log(incremental.open(), table)) == bag(
                full.read(table)
            )


@pytest.mark.parametrize("job", ["write_through_it_view"])
def test_only_generated_employee_ids_depend_on_arrival_order(runs, job):
    full_df, incremental_df = (
        runs[job, n].result()[0].read("employees").drop("emp_id") for n in (1, 3)
    )
    assert bag(incremental_df) == bag(full_df)
