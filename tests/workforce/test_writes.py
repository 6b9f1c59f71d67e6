from datetime import date

import pytest

from tallyhouse.plans.workforce import maintenance
from tallyhouse.plans.workforce.corrections import (
    apply_employee_corrections,
    write_through_it_view,
)
from tallyhouse.plans.workforce.hiring import hire_employees, hire_if_absent
from tallyhouse.plans.workforce.pay import salary_totals
from tests.support.rows import at, change, department, employee, money, project
from tests.support.world import by_key


def make_employee_insert(change_id: int, **values) -> dict:
    return change(change_id, "employees", "INSERT", None, values)


def correct(change_id: int, emp_id, **values) -> dict:
    return change(change_id, "employees", "UPDATE", emp_id, values)


def test_archived_employee_ids_are_not_reused(world):
    world.add(
        employees=[employee(7, status="Inactive")],
        row_changes=[make_employee_insert(1, status="Inactive")],
    )
    for job in (maintenance.archive_inactive_employees, hire_employees) * 2:
        world.run(job)
    world.add(row_changes=[make_employee_insert(2, department=None)]).run(
        hire_employees
    )

    assert by_key(world.read("employee_archive"), "emp_id").keys() == {7, 8}
    assert by_key(world.read("employees"), "emp_id", "department", "salary") == {
        9: (None, 40_000)
    }


def test_hire_if_absent_skips_existing_and_duplicate_names(world):
    existing_name = {"first_name": "First1", "last_name": "Last1"}
    new_name = {
        "first_name": "A",
        "last_name": "B",
    }
    world.add(
        employees=[employee(1)],
        row_changes=[
            make_employee_insert(3, **new_name),
            make_employee_insert(1, **existing_name),
            make_employee_insert(2, **new_name),
        ],
    )
    outcomes = by_key(world.run(hire_if_absent), "change_id", "outcome")
    assert outcomes == {1: "exists", 2: "inserted", 3: "repeat"}
    employees = by_key(world.read("employees"), "emp_id", "first_name", "department")
    assert employees == {1: ("First1", "IT"), 2: ("A", "General")}


def test_late_arriving_correction_does_not_overwrite_newer_value(world):
    world.add(
        employees=[employee(1)],
        row_changes=[correct(5, 1, email="new"), correct(6, "01", email="x")],
    )
    world.run(apply_employee_corrections)
    world.add(row_changes=[correct(2, 1, email="old", manager_id=4)]).run(
        apply_employee_corrections
    )

    employees = by_key(
        world.read("employees"), "emp_id", "email", "manager_id", "salary"
    )
    assert employees == {1: ("new", 4, 50_000)}
    assert by_key(world.read("skipped_corrections"), "change_id", "reason") == {
        6: "record_not_found"
    }


def test_view_writes_affect_only_visible_rows_and_columns(world):
    world.add(
        employees=[employee(1, dept_id=101), employee(2, dept_id=102)],
        row_changes=[
            correct(2, 1, salary=2, status="hidden"),
            correct(1, 1, salary=1, first_name="Renamed"),
            correct(3, 1, dept_id=102, salary=3),
            correct(4, 2, salary=4),
            make_employee_insert(5, dept_id=101, status="hidden"),
        ],
    ).run(write_through_it_view)

    assert by_key(
        world.read("employees"), "emp_id", "first_name", "salary", "status"
    ) == {
        1: ("Renamed", 2, "Active"),
        2: ("First2", 50_000, "Active"),
        3: (None, 40_000, "Active"),
    }
    rejected_writes = by_key(world.read("refused_view_writes"), "change_id", "outcome")
    assert rejected_writes == {3: "check_failed", 4: "not_visible"}

    world.add(row_changes=[correct(0, 1, salary=300, last_name="Late")]).run(
        write_through_it_view
    )
    assert by_key(world.read("employees"), "emp_id", "last_name", "salary")[1] == (
        "Late",
        2,
    )


@pytest.mark.parametrize("salary", [100, 99_000_000])
def test_decimal_types_do_not_depend_on_raise_amount(world, salary):
    world.add(employees=[employee(1, "Sales", salary)]).run(
        maintenance.raise_and_promote
    )
    assert dict(world.read("employees").dtypes)["salary"] == "decimal(18,2)"
    totals_df = world.run(salary_totals)
    assert dict(totals_df.dtypes)["max_salary"] == "decimal(10,2)"
    if salary == 100:
        assert totals_df.first().max_salary == 115
    else:
        with pytest.raises(Exception, match="113850000.00 cannot be represented"):
            totals_df.first()


def test_raise_is_applied_once_per_business_day(world):
    world.add(employees=[employee(1, "IT", 100), employee(2, "HR", 100)])
    for as_of in (at(), at(hours=1), at(days=1)):
        world.run(maintenance.raise_and_promote, as_of=as_of)
    assert by_key(world.read("employees"), "emp_id", "salary") == {1: 10_100, 2: 100}


def test_archive_accepts_salaries_exceeding_original_precision(world):
    world.add(employees=[employee(1, status="Inactive")]).run(
        maintenance.archive_inactive_employees
    )
    world.add(
        row_changes=[make_employee_insert(1, salary=99_999_999, status="Inactive")]
    ).run(hire_employees)
    world.run(maintenance.maintain_workforce)
    archived = by_key(world.read("employee_archive"), "emp_id", "salary")
    assert archived == {1: 50_000, 2: money("109999998.9")}


def test_maintenance_commits_all_tables_atomically(world):
    end_date = date(2024, 12, 1)
    world.add(
        employees=[
            *[employee(n, "IT", 50_000) for n in range(1, 4)],
            employee(4, "HR", 50_000, first_name="Emp4"),
            employee(5, "HR", 10_000, status="Inactive"),
            employee(6, "HR", 10_000, status="Terminated"),
        ],
        departments=[
            department(1, "Senior"),
            department(2, "Junior"),
            department(3, None),
        ],
        projects=[
            project(1, 1, 60_000, end_date=end_date),
            project(2, 1, 1, end_date=date(2022, 1, 1)),
        ],
    ).run(maintenance.maintain_workforce)

    assert world.open().version == 1
    salaries = by_key(world.read("employees"), "emp_id", "salary")
    assert salaries == {1: 57_750, 2: 57_750, 3: 57_750, 4: 63_525}
    assert by_key(world.read("employee_archive"), "emp_id", "department") == {
        5: "General"
    }
    assert by_key(world.read("it_staff_before"), "emp_id", "salary") == dict.fromkeys(
        [1, 2, 3], 50_000
    )
    assert by_key(world.read("departments"), "dept_id", "budget") == {
        1: 66_000,
        3: None,
    }
    assert by_key(world.read("projects"), "project_id", "end_date") == {
        1: date(2024, 12, 31)
    }
    assert by_key(world.read("deleted_projects"), "project_id").keys() == {2}
