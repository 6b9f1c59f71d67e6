"""Check jobs against hand-calculated results for small synthetic company, bank and shop data."""

from collections import Counter
from datetime import date
from itertools import product

import pytest

from tallyhouse.catalog import jobs
from tests.support import rows as make
from tests.support.parallel import run_cases_concurrently, selected_cases
from tests.support.rows import account, at, change, customer, money, transaction
from tests.support.world import World


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


COMPANY_TABLES = {
    "employees": [
        make.employee(
            emp_id, dept_name, salary, dept_id=dept_id, last_name=last_name, **overrides
        )
        for emp_id, dept_name, dept_id, salary, last_name, overrides in [
            (
                1,
                "IT",
                101,
                70_000,
                "Stone",
                {"hire_date": day("2019-06-30"), "email": "a@x"},
            ),
            (
                2,
                "IT",
                101,
                60_000,
                "Jones",
                {"manager_id": 1, "email": "a@x", "age": 71},
            ),
            (3, "Sales", 103, 55_000, "Moss", {"manager_id": 2, "status": "Inactive"}),
            (
                4,
                "HR",
                102,
                45_000,
                "Park",
                {"manager_id": 9, "hire_date": day("2020-07-01")},
            ),
            (5, None, None, None, None, {"manager_id": 5}),
        ]
    ],
    "departments": table(
        "dept_id dept_name location budget",
        (101, "IT", "Building A", 150_000),
        (102, "HR", "Building B", 100_000),
        (103, "Sales", "Building C", None),
        (104, "Lab", "Building A", 1_000),
    ),
    "projects": [
        make.project(1, 101, 100_000, end_date=day("2022-12-31"), status="Completed"),
        make.project(2, 101, 160_000, end_date=day("2023-01-01"), status="Active"),
        make.project(
            3, 103, 50_000, start_date=day("2022-06-01"), end_date=day("2022-05-01")
        ),
        make.project(4, None, None),
    ],
    "assignments": [
        make.project_assignment(1, 1, 1, 100, assignment_date=day("2022-03-01")),
        make.project_assignment(2, 3, 1, 60.5, assignment_date=day("2022-03-02")),
        make.project_assignment(3, 1, 2, 8, assignment_date=day("2022-03-09")),
        make.project_assignment(4, 1, 2, 2, assignment_date=day("2022-03-09")),
    ],
    "grant_log": table(
        "seq action grantee role_name object_name privilege",
        (1, "GRANT", "reader", None, "pay", "ALL"),
        *[
            (n, "REVOKE", "reader", None, "pay", p)
            for n, p in enumerate(["INSERT", "DELETE"], 2)
        ],
        (4, "REVOKE", "reader", None, "pay", "UPDATE"),
        (5, "GRANT", "editor", None, "pay", "UPDATE"),
        (6, "GRANT", "editor", "reader"),
        (7, "GRANT", "eve", "editor"),
        (8, "REVOKE", "eve", None, "pay", "SELECT"),
        (9, "GRANT", "max", "editor"),
        (10, "REVOKE", "max", "editor"),
    ),
}
NEW_ACCOUNT_VALUES = {"customer_id": "bo", "account_number": "N", "currency": "KZT"}
BANK_TABLES = {
    "bank_customers": [
        customer("ann", 100, email="a@x"),
        customer("bo"),
        customer("cy", email="A@X"),
    ],
    "bank_accounts": [
        account("A", "ann", 1_000),
        account("U", "ann", 10, "USD"),
        account("B", "bo"),
        account("C", "cy", 5, is_active=False),
    ],
    "exchange_rates": [make.rate("USD", "KZT", 470)],
    "bank_transactions": [
        transaction("t1", "a", "b", 6_000_000, created_at=at(days=-2)),
        transaction("t2", "b", "c", 600_000, created_at=at(days=-2, hours=1)),
        transaction("t3", "a", "b", 60),
        transaction("t4", "a", "b", 60, created_at=at(seconds=30)),
        transaction(
            "t5", None, "u", 900, amount=money(2), currency="USD", type="deposit"
        ),
        transaction(
            "t6", "a", "b", 10, created_at=at(hours=1), completed_at=at(), type="salary"
        ),
        transaction("t7", "a", "b", 5, created_at=at(hours=2), status="pending"),
    ],
    "row_changes": [
        change(
            1, "bank_accounts", "INSERT", "n1", NEW_ACCOUNT_VALUES | {"currency": "GBP"}
        ),
        change(
            2, "bank_accounts", "INSERT", "n2", NEW_ACCOUNT_VALUES | {"balance": 1.005}
        ),
        change(3, "bank_accounts", "INSERT", "n3", NEW_ACCOUNT_VALUES),
        change(
            4,
            "bank_accounts",
            "INSERT",
            "n4",
            NEW_ACCOUNT_VALUES | {"is_active": "yes"},
        ),
        change(
            5, "bank_customers", "UPDATE", "bo", {"status": "blocked", "email": None}
        ),
        change(6, "bank_customers", "UPDATE", "ann", {"daily_limit_kzt": 100}),
        change(7, "bank_customers", "DELETE", "cy", changed_at=None),
    ],
}
SHOP_TABLES = {
    "customer": table("c_custkey c_name", (1, "Ann"), (2, None)),
    "part": table("p_partkey p_name p_retailprice", (1, "Bolt", 2.0), (2, "Nut", 0.0)),
    "orders": table(
        "o_orderkey o_custkey o_orderstatus o_totalprice",
        (1, 1, "O", 9),
        (2, 2, "F", 9),
    ),
    "lineitem": table(
        "l_orderkey l_linenumber l_partkey l_quantity l_extendedprice",
        *[
            (1, 1, 1, 1, 2),
            (1, 2, 2, 1, 2),
            (2, 1, 1, 1, 2),
            (1, 3, 1, 1, 2),
            (1, 3, 1, 1, 2),
        ],
    ),
}

JUNE_28 = day("2024-06-28")
JUNE_30 = day("2024-06-30")
EXPECTED_OUTPUTS = {
    "employee_directory": (
        "emp_id upper_name monthly_salary years_with_company",
        (1, "FIRST1 STONE", money("5833.33"), 5),
        (2, "FIRST2 JONES", 5_000, None),
        (3, "FIRST3 MOSS", money("4583.33"), None),
        (4, "FIRST4 PARK", 3_750, 3),
        (5, None, None, None),
    ),
    "employee_screens": (
        "emp_id screen",
        *product((1, 2), ("mid_salary", "name_s_or_j", "dept_101_above_52000")),
        *[(2, "managed_it"), (4, "recent_hire"), (4, "hired_2020")],
    ),
    "employee_cohorts": (
        "emp_id cohort",
        *[(1, "well_paid_or_recent"), (4, "well_paid_or_recent"), (1, "well_paid_it")],
        *[(n, "never_assigned") for n in (2, 4, 5)],
    ),
    "assigned_employees": ("emp_id on_active_project", (1, True), (3, False)),
    "employee_managers": (
        "emp_id manager_emp_id",
        (1, None),
        (2, 1),
        (3, 2),
        (4, None),
        (5, 5),
    ),
    "employee_details": (
        "emp_id salary_level",
        *[(1, "High"), (2, "Medium"), (3, "Medium"), (4, "Low")],
    ),
    "employee_placements": (
        "dept_name",
        ("IT",),
        ("IT",),
        ("Sales",),
        ("HR",),
        (None,),
    ),
    "audience_extracts": ("audience dept_id", ("hr", 102), *[("finance", None)] * 5),
    "management_chains": (
        "emp_id state top_emp_id depth",
        *[(1, "rooted", 1, 0), (2, "rooted", 1, 1), (3, "rooted", 1, 2)],
        *[(4, "broken", 4, 0), (5, "loop", None, None)],
    ),
    "manager_rollup": (
        "emp_id total_reports total_salaries",
        (1, 2, 115_000),
        (2, 1, 55_000),
    ),
    "salary_totals": ("max_salary min_salary total_payroll", (70_000, 45_000, 230_000)),
    "salary_ladder": ("emp_id position", (5, 1), (1, 2), (2, 3), (3, 4), (4, 5)),
    "high_earners": ("emp_id dept_name position", (1, "IT", 1), (2, "IT", 2)),
    "earners_above_any_sales": ("emp_id salary", (1, 70_000), (2, 60_000)),
    "salary_rank_with_hours": (
        "emp_id rank_in_dept avg_hours",
        *[(1, 1, 110 / 3), (2, 2, None), (3, 1, 60.5), (4, 1, None), (5, 1, None)],
    ),
    "dept_statistics": (
        "dept_name employee_count avg_salary",
        *[("IT", 2, 65_000), ("HR", 1, 45_000), ("Sales", 1, 55_000), ("Lab", 0, None)],
    ),
    "refresh_dept_summary": (
        "dept_id total_salaries total_project_budget",
        *[
            (101, 260_000, 520_000),
            (102, 45_000, 0),
            (103, 55_000, 50_000),
            (104, 0, 0),
        ],
    ),
    "department_headcounts": (
        "dept_id employee_count",
        (101, 2),
        (102, 1),
        (103, 1),
        (104, 0),
    ),
    "well_paid_departments": ("dept_id avg_salary", (101, 65_000), (103, 55_000)),
    "department_staff": (
        "dept_id emp_id",
        (101, 1),
        (101, 2),
        (102, 4),
        (103, 3),
        (104, None),
    ),
    "department_portfolios": (
        "dept_id project_id",
        *[(101, 1), (101, 2), (102, None), (103, 3), (104, None), (None, 4)],
    ),
    "department_roster": (
        "emp_id project_id",
        *[(1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (4, None), (None, None)],
    ),
    "department_month_grid": (
        "dept_id hours",
        (101, 170.5),
        (102, 0),
        (103, 0),
        (104, 0),
    ),
    "department_names_in_use": (
        "department is_known",
        *[("IT", True), ("HR", True), ("Sales", True), (None, False)],
    ),
    "staff_in_building": (
        "dept_name in_building",
        *[("IT", True)] * 2,
        *[(None, False)] * 3,
    ),
    "staffing_orphans": ("emp_id dept_id", (5, None), (None, 104)),
    "project_labels": (
        "position budget_category project_info",
        (1, "Small", "Project: Project 4 - Budget: $ - Status: "),
        (2, "Small", "Project: Project 3 - Budget: $50000.00 - Status: "),
        (3, "Medium", "Project: Project 1 - Budget: $100000.00 - Status: Completed"),
        (4, "Large", "Project: Project 2 - Budget: $160000.00 - Status: Active"),
    ),
    "project_hours": (
        "project_name total_hours num_employees",
        ("Project 1", 160.5, 2),
    ),
    "project_overview": ("budget team_size", (100_000, 2), (160_000, 2), (50_000, 1)),
    "refresh_project_stats": (
        "dept_name count_employees",
        ("IT", 2),
        ("IT", 2),
        ("Sales", 1),
    ),
    "high_budget_projects": (
        "project_id approval_status",
        *[(1, "standard process"), (2, "critical review required")],
    ),
    "employee_constraint_violations": (
        "emp_id rule",
        *[(2, "age_range"), (2, "unique_email"), (5, "name_required")],
    ),
    "project_constraint_violations": ("project_id rule", (3, "ends_after_start")),
    "duplicate_assignment_keys": (
        "row_count first_assignment_id last_assignment_id",
        (2, 3, 4),
    ),
    "raise_and_promote": ("emp_id new_salary", (1, 75_000), (2, 65_000), (3, 63_250)),
    "raise_by_department_budget": (
        "emp_id new_salary",
        *[(1, 77_000), (2, 66_000), (3, 57_750), (4, 47_250), (5, None)],
    ),
    "rebudget_departments": (
        "dept_id new_budget",
        *[(101, 78_000), (102, 54_000), (103, 66_000), (104, None)],
    ),
    "clean_incomplete_employees": ("emp_id action", (5, "DELETE")),
    "delete_unstaffed_departments": ("dept_id budget", (104, 1_000)),
    "delete_ended_projects": ("outcome blocking_rows", ("blocked", 2), ("deleted", 0)),
    "archive_inactive_employees": ("stored_in", ("archive",), *[("employees",)] * 4),
    "store_employees_by_hire_year": (
        "hire_year hired",
        (2019, 1),
        (2020, 1),
        (None, 3),
    ),
    "store_expensive_projects": ("project_id budget", (1, 100_000), (2, 160_000)),
    "effective_privileges": (
        "principal privilege hops",
        *[("reader", "SELECT", 0), ("editor", "UPDATE", 0), ("editor", "SELECT", 1)],
        *[("eve", "UPDATE", 1), ("eve", "SELECT", 2)],
    ),
    "daily_transaction_report": (
        "tx_date type tx_count running_total_kzt prev_day_total_kzt",
        (JUNE_28, "transfer", 2, 6_600_000, None),
        (JUNE_30, "deposit", 1, 6_600_900, 6_600_000),
        (JUNE_30, "salary", 1, 6_600_910, 900),
        (JUNE_30, "transfer", 2, 6_601_030, 10),
    ),
    "daily_trend_by_type": (
        "total_kzt running_total_kzt day_over_day_pct",
        *[(6_600_000, 6_600_000, None), (0, 6_600_000, -100), (120, 6_600_120, None)],
        *[(900, 900, None), (10, 10, None), *[(0, 0, None)] * 7],
    ),
    "refresh_salary_summary": (
        "month total_salary_kzt",
        (day("2024-06-01"), 10),
        (None, None),
    ),
    "account_turnover": (
        "account_id turnover_kzt",
        ("a", 130),
        ("u", 900),
        ("b", 130),
        ("c", 0),
    ),
    "customer_daily_outflow": (
        "customer_id outflow_kzt over_limit",
        *[("ann", 6_000_000, True), ("bo", 600_000, False), ("ann", 130, True)],
    ),
    "latest_transactions": (
        "transaction_id recency",
        *[("t7", 1), ("t6", 2), ("t4", 3), ("t3", 4), ("t1", 5), ("t2", 1)],
    ),
    "account_statements": (
        "account_id line_no running_kzt",
        *[
            ("a", 1, -6_000_000),
            ("a", 2, -6_000_060),
            ("a", 3, -6_000_120),
            ("a", 4, -6_000_130),
        ],
        *[
            ("b", 1, 6_000_000),
            ("b", 2, 5_400_000),
            ("b", 3, 5_400_060),
            ("b", 4, 5_400_120),
        ],
        *[("b", 5, 5_400_130), ("c", 1, 600_000), ("u", 1, 900)],
    ),
    "revalue_transactions": ("rate difference_kzt", (470, 40), *[(1, 0)] * 6),
    "own_account_routes": (
        "from_account_id to_account_id rate",
        ("a", "u", None),
        ("u", "a", 470),
    ),
    "flag_large_amount": ("transaction_id", ("t1",)),
    "flag_rapid_sequence": ("transaction_id earlier_count", ("t4", 1)),
    "repeated_payment_pairs": (
        "earlier_id later_id gap_micros",
        ("t3", "t4", 30_000_000),
    ),
    "customer_risk_profile": (
        "customer_id tx_count big_count rapid_count",
        ("ann", 5, 1, 1),
    ),
    "trace_large_transfers": (
        "transaction_id hops to_account_id",
        ("t1", 0, "b"),
        ("t2", 1, "c"),
    ),
    "transfer_networks": ("network_id network_size", *[("a", 3)] * 3, ("u", 1)),
    "top_transfer_corridors": (
        "position from_name to_name tx_count total_kzt",
        *[(1, "Ann", "Bo", 3, 6_000_120), (2, "Bo", "Cy", 1, 600_000)],
    ),
    "store_ledger_by_account": (
        "from_account_id tx_count",
        ("a", 5),
        ("b", 1),
        (None, 1),
    ),
    "store_for_account_joins": (
        "account_number sent_kzt",
        ("A", 6_000_130),
        ("B", 600_000),
    ),
    "store_customers_by_email": (
        "email_key matches",
        ("a@x", 2),
        ("a@x", 2),
        (None, 0),
    ),
    "store_active_accounts": (
        "account_number balance",
        ("A", 1_000),
        ("U", 10),
        ("B", 0),
    ),
    "search_change_values": ("search change_id", ("blocked", 5), ("email_cleared", 5)),
    "load_accounts": (
        "change_id sqlstate balance",
        *[
            (1, "23514", None),
            (2, None, money("1.01")),
            (3, "23505", None),
            (4, "22P02", None),
        ],
    ),
    "check_bank_integrity": (
        "record_id rule",
        *[(account_id, "unique_account_number") for account_id in ("n1", "n2", "n3")],
        *[("n1", "account_currency"), ("c", "customer_exists")],
    ),
    "audit_bulk_writes": (
        "job table_name record_count changed_count net_change",
        ("merge_customer_changes", "bank_customers", 2, 1, 0),
        ("load_accounts", "bank_accounts", 1, 1, money("1.01")),
        ("open_customer_accounts", "bank_accounts", 3, 3, None),
        ("post_pending_transfers", "bank_accounts", 2, 2, 0),
        ("post_pending_transfers", "bank_transactions", 1, 1, 0),
    ),
    "load_shop_orders": (
        "table_name outcome row_count",
        *[(table_name, "accepted", 1) for table_name in SHOP_TABLES],
        *[("customer", "23502", 1), ("part", "23514", 1), ("orders", "23503", 1)],
        *[("lineitem", "23503", 2), ("lineitem", "23505", 2)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    source = (
        World(spark, tmp_path_factory.mktemp("worked"))
        .add(**COMPANY_TABLES, **BANK_TABLES, **SHOP_TABLES)
        .source
    )
    jobs_by_name = jobs()
    job_names = [case["job"] for case in selected_cases(request)]
    return run_cases_concurrently(
        lambda name: jobs_by_name[name](spark, source).toArrow(), reversed(job_names)
    )


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_job_matches_expected_output(results, job):
    columns, *expected_rows = EXPECTED_OUTPUTS[job]
    actual_rows = results[job].result().select(columns.split()).to_pylist()
    assert Counter(tuple(row.values()) for row in actual_rows) == Counter(expected_rows)
