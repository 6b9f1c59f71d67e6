"""Check workforce reports against hand-calculated results for a small dataset."""

import pytest

from tallyhouse.plans.workforce import departments
from tallyhouse.plans.workforce.pay import department_profile
from tests.support.rows import project_assignment, department, employee, project
from tests.support.world import by_key


@pytest.fixture
def company(world):
    return world.add(
        departments=[department(1, "IT"), department(2, "Idle")],
        employees=[
            employee(1, salary=55_000, dept_id=1),
            employee(2, salary=50_000, dept_id=1),
            employee(3, None, 45_000),
        ],
        projects=[
            project(1, 1, 100_000),
            project(2, 1, 150_000),
            project(3, None, 200_000),
        ],
        assignments=[
            project_assignment(1, 1, 1, 8),
            project_assignment(2, 3, 1, 2),
            project_assignment(3, None, 2, 1),
        ],
    )


def test_join_fan_out_inflates_dashboard_but_not_true_costs(company):
    dashboard_df = company.run(departments.dept_dashboard)
    assert by_key(dashboard_df, "dept_id", *dashboard_df.columns[3:]) == {
        1: (4, 52_500, 500_000, 125_000),
        2: (0, None, 0, None),
    }
    costs_df = company.run(departments.department_true_costs)
    assert by_key(costs_df, *costs_df.columns) == {
        1: (2, 105_000, 2, 250_000, 11, 2),
        2: (0,) * 6,
    }


def test_max_name_is_independent_of_top_earner(company):
    profile = by_key(
        company.run(department_profile), "department", "max_name", "top_earner_id"
    )
    assert profile == {"IT": ("First2 Last2", 1), None: ("First3 Last3", 3)}
