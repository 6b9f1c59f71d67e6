import re
from pathlib import Path

import pytest

from tallyhouse import Warehouse, adhoc
from tests.support.rows import account, employee, rate, transaction
from tests.support.world import bag, by_key, run_sql

STATEMENTS = {
    "natural join": """
        SELECT emp_id, location
        FROM employees NATURAL JOIN (SELECT dept_id, location FROM departments)""",
    "set operations": """
        (SELECT dept_id FROM employees INTERSECT SELECT dept_id FROM projects)
        UNION (SELECT dept_id FROM departments EXCEPT SELECT dept_id FROM projects)""",
    "subqueries": """
        SELECT emp_id, (SELECT count(*) FROM assignments WHERE employee_id = emp_id) AS bookings
        FROM employees e
        WHERE dept_id IN (SELECT dept_id FROM projects WHERE project_name > 'Beta')
          AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.manager_id = e.emp_id)""",
    "literal rows": """
        SELECT label, count(*) AS staff
        FROM employees JOIN (VALUES (101, 'core'), (102, 'support')) kinds(dept_id, label)
            USING (dept_id)
        GROUP BY label""",
    "top rows": "SELECT emp_id FROM employees ORDER BY salary DESC NULLS LAST, emp_id LIMIT 7",
}


@pytest.mark.parametrize("kind", STATEMENTS)
def test_standard_sql_matches_duckdb(spark, awkward_source, kind):
    actual = bag(adhoc.run_query(Warehouse(spark, awkward_source), STATEMENTS[kind]))
    assert actual and actual == bag(run_sql(awkward_source, STATEMENTS[kind]))


def test_sql_evaluates_bank_functions_per_row(world):
    world.add(
        bank_accounts=[
            account(currency, "ann", 2, currency) for currency in ("KZT", "USD", "EUR")
        ],
        exchange_rates=[rate("USD", "KZT", 470)],
        bank_transactions=[transaction("t", "usd", "usd", 5)],
    )
    query = """
        SELECT currency, balance * current_rate(currency, 'KZT') AS kzt,
               turnover_today(account_id) AS turnover
        FROM bank_accounts"""
    assert by_key(
        adhoc.run_query(world.open(), query), "currency", "kzt", "turnover"
    ) == {
        "KZT": (2, 0),
        "USD": (940, 5),
        "EUR": (None, 0),
    }


def test_documented_update_example_is_idempotent(spark, world):
    guide = (Path(__file__).parents[1] / "docs" / "sql.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", guide, re.DOTALL)
    world.add(employees=[employee(1, "HR", 100), employee(2, "IT", 100)])
    for _ in range(2):
        exec(example, {"spark": spark, "source": world.source, "store": world.store})
    assert by_key(world.read("employees"), "emp_id", "salary") == {1: 103, 2: 100}
