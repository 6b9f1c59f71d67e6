"""Helpers for building test source directories and comparing job results."""

import os
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import Warehouse
from tallyhouse.sources.schemas import DECLARED_SCHEMAS, schema_of


def write_tables(source_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Append a Parquet file to each table, with a later modification time than its existing files."""
    for name, rows in tables.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        latest_mtime = max(
            (path.stat().st_mtime for path in table_dir.iterdir()), default=None
        )
        path = table_dir / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema_of(name))), path
        )
        if latest_mtime is not None:
            os.utime(path, (latest_mtime + 1, latest_mtime + 1))


def read_tables(source: str, *names: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist() for name in names
    }


def run_sql(source: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in DECLARED_SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def records(rows) -> list[dict]:
    """Collect a DataFrame or Arrow table as dicts, with UTC timestamps regardless of local time zone."""
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def by_key(rows, key: str, *value_columns: str) -> dict:
    """Map a unique key column to one column's value, or to a tuple for multiple columns."""
    collected = records(rows)
    assert len({row[key] for row in collected}) == len(
        collected
    ), f"{key} is not unique"
    if len(value_columns) == 1:
        return {row[key]: row[value_columns[0]] for row in collected}
    return {row[key]: tuple(row[name] for name in value_columns) for row in collected}


def bag(rows) -> Counter:
    """Return rows as an unordered multiset, with floats rounded to nine significant digits."""

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(
                sorted((key, to_hashable(item)) for key, item in value.items())
            )
        if isinstance(value, list):
            return tuple(map(to_hashable, value))
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(map(to_hashable, rows if isinstance(rows, list) else records(rows)))


class World:
    """Test environment with initially empty source tables and a sibling store directory."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.source = str(base_dir / "source")
        self.store = str(base_dir / "store")
        self.add(**{name: [] for name in DECLARED_SCHEMAS})

    def add(self, **tables: list[dict]) -> "World":
        write_tables(Path(self.source), tables)
        return self

    def run(self, job, **options):
        return job(self.spark, self.source, self.store, **options)

    def open(self) -> Warehouse:
        return Warehouse(self.spark, self.source, self.store)

    def read(self, table: str):
        return self.open().read(table)

    def snapshot(self) -> dict[str, Counter]:
        warehouse = self.open()
        return {name: bag(warehouse.read(name)) for name in warehouse.stored_tables}
