"""Check that jobs match their reference SQL queries and that every job handles empty tables."""

import re
from pathlib import Path

import pytest

from tallyhouse.catalog import get_reference_queries, jobs
from tests.support.parallel import run_cases_concurrently, selected_cases
from tests.support.world import bag, run_sql

JOBS, SQL = jobs(), get_reference_queries()
GUIDE = (Path(__file__).parents[1] / "docs" / "columns.md").read_text()
COLUMNS = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", GUIDE, re.MULTILINE))


@pytest.fixture(scope="module")
def results(request, spark):
    """Return futures keyed by (job, source), checking each result against its documented schema."""
    cases = [(case["job"], case["source"]) for case in selected_cases(request)]
    source_dirs = {
        source: request.getfixturevalue(f"{source}_source") for _, source in cases
    }

    def run_case(case: tuple[str, str]):
        job, source = case
        result_df = JOBS[job](spark, source_dirs[source])
        assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[job]
        return result_df.toArrow()

    # Start the jobs without reference SQL first because they take the longest.
    return run_cases_concurrently(
        run_case, sorted(cases, key=lambda case: (case[0] in SQL, case[1]))
    )


@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL)
def test_job_matches_reference_sql(request, results, job, source):
    actual = results[job, source].result()
    expected = run_sql(request.getfixturevalue(f"{source}_source"), SQL[job])
    assert actual.column_names == expected.column_names
    assert bag(actual) == bag(expected)
    assert actual.num_rows or source == "empty"


@pytest.mark.parametrize("source", ["empty"])
@pytest.mark.parametrize("job", sorted(JOBS.keys() - SQL.keys()))
def test_job_without_sql_returns_no_rows_for_empty_input(results, job, source):
    assert results[job, source].result().num_rows == 0
