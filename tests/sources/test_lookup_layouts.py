"""Each lookup table's files must cover sorted, non-overlapping ranges of its lookup key."""

from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse import Warehouse
from tallyhouse.catalog import jobs
from tests.support.plans import settings


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("store_customers_by_email", "customers_by_email", "email_key"),
        ("store_active_accounts", "active_accounts", "customer_id"),
        ("store_employees_by_pay", "employees_by_pay", "dept_id"),
        ("store_employees_by_name", "employees_by_name", "name_key"),
        ("store_employees_by_hire_year", "employees_by_year", "hire_year"),
        ("store_expensive_projects", "expensive_projects", "budget"),
    ],
)
def test_files_are_range_partitioned_and_sorted(
    spark, sample_source, tmp_path, job, table, key
):
    with settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        jobs()[job](spark, sample_source, str(tmp_path))
    files = sorted(
        Warehouse(spark, sample_source, str(tmp_path)).read(table).inputFiles()
    )
    keys_per_file = [
        pq.read_table(urlparse(url).path)[key].drop_null().to_pylist() for url in files
    ]
    assert sum(map(bool, keys_per_file)) > 1
    assert all(
        a <= b for a, b in pairwise(value for keys in keys_per_file for value in keys)
    )
