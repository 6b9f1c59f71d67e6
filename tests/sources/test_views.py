import pytest

from tallyhouse import adhoc
from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.plans import standing_reports
from tallyhouse.plans.workforce.departments import refresh_dept_summary
from tallyhouse.plans.workforce.extracts import audience_extracts, employee_details
from tallyhouse.plans.workforce.maintenance import raise_and_promote
from tallyhouse.plans.workforce.pay import high_earners
from tallyhouse.scratch import workspace
from tallyhouse.sources import views
from tallyhouse.sources.warehouse import NotPopulatedError, Warehouse
from tallyhouse.sources.writes import View
from tests.support.rows import (
    account,
    customer,
    department,
    employee,
    project,
    transaction,
)
from tests.support.world import by_key


@pytest.fixture
def office(world):
    return world.add(
        departments=[department(102, "HR")], employees=[employee(1, dept_id=102)]
    )


def test_view_reflects_new_files_and_versions_after_rename(office):
    office.run(employee_details, view="details")
    views.rename_view(office.open(), "details", "renamed_details")

    def read_salary_levels():
        return by_key(office.read("renamed_details"), "emp_id", "salary_level")

    office.add(employees=[employee(2, salary=45_000, dept_id=102)])
    assert read_salary_levels() == {1: "Medium", 2: "Low"}

    office.run(raise_and_promote)
    assert read_salary_levels() == {1: "Medium", 2: "Medium"}

    views.drop_view(office.open(), "renamed_details")
    assert not office.open().views and office.read("employees").count() == 2


def test_reports_persist_across_sessions_and_workspaces_and_stay_current(spark, office):
    with workspace(spark):
        standing_reports.publish(office.open(), DEFAULT_AS_OF)
        office.run(high_earners, above=50_000)
    office.run(raise_and_promote)
    office.add(
        projects=[project(1, 102, 80_000)],
        bank_customers=[customer("ann", 12_000_000)],
        bank_accounts=[account("A", "ann")],
        bank_transactions=[transaction("t", "a", None, 6_000_000)],
    )

    warehouse = Warehouse(spark.newSession(), office.source, office.store)
    assert by_key(
        standing_reports.control_totals(warehouse), "report", "row_count", "total"
    ) == {
        **dict.fromkeys(["employee_details", "high_earners"], (1, 55_000)),
        "audience_extracts": (2, 110_000),
        **dict.fromkeys(["dept_statistics", "project_overview"], (1, 1)),
        **dict.fromkeys(["high_budget_projects", "dept_dashboard"], (1, 80_000)),
        "customer_balance_summary": (1, 50),
        **dict.fromkeys(
            ["daily_transaction_report", "suspicious_activity"], (1, 6_000_000)
        ),
    }
    assert adhoc.run_query(
        warehouse, "SELECT position FROM High_Earners"
    ).collect() == [(1,)]


def test_rejects_name_collisions_between_views_and_tables(spark, office):
    office.run(employee_details)
    operations = [
        lambda warehouse: views.rename_view(warehouse, "employee_details", "employees"),
        lambda warehouse: views.drop_view(warehouse, "employees"),
        lambda warehouse: views.refresh_report(
            warehouse, "employee_details", spark.range(1)
        ),
    ]
    for operation in operations:
        with pytest.raises(ValueError, match="both a table and a view"):
            operation(office.open())


@pytest.mark.parametrize(
    "report", ["os:system", "tallyhouse.scratch:os.system", "tallyhouse.cli:date"]
)
def test_view_definition_cannot_execute_arbitrary_code(office, report):
    with pytest.raises(ValueError, match="not a report"):
        View(report, {}).evaluate(office.open())


def test_extracts_expose_only_permitted_rows_and_columns(office):
    office.add(employees=[employee(2, dept_id=101)]).run(audience_extracts)
    assert by_key(office.read("hr_employees"), "emp_id").keys() == {1}
    assert office.read("finance_employees").columns == ["emp_id", "emp_name", "salary"]


def test_materialized_view_is_stale_until_refreshed(office):
    office.run(refresh_dept_summary)
    office.add(employees=[employee(2, dept_id=102)])
    assert office.read("dept_summary").first().total_employees == 1
    assert office.run(refresh_dept_summary).first().total_employees == 2


def test_materialized_view_is_unreadable_until_refresh_succeeds(spark, world):
    df = spark.range(2)
    views.define_report(world.open(), "report", df)
    with pytest.raises(ConstraintError, match="23505"):
        views.refresh_report(world.open(), "report", df.union(df), unique_key=["id"])
    with pytest.raises(NotPopulatedError, match="refresh it first"):
        world.read("report")
    assert (
        views.refresh_report(world.open(), "report", df, unique_key=["id"]).count() == 2
    )
