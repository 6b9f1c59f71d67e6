"""Helpers for configuring Spark execution and inspecting query plans."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrameWriter

from tallyhouse.operators import admission, joins, ordered


def shrink_partitions(monkeypatch) -> None:
    """Lower partition size thresholds so small inputs exercise the large-input code paths."""
    monkeypatch.setattr(ordered, "SLICE_ROWS", 40)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr(admission, "BLOCK_LEGS", 120)
    monkeypatch.setattr(joins, "TILE_ROWS", 3)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override ``spark.sql.*`` settings, restoring them on exit."""
    values = {f"spark.sql.{name}": value for name, value in values.items()}
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def record_writes(monkeypatch) -> list:
    """Return a list that captures every DataFrame subsequently materialized or published as Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def count_scans(table: str, *dfs) -> int:
    """Count the scans of an input table across the DataFrames' query plans."""
    with settings(dfs[0].sparkSession, {"maxMetadataStringLength": "2000"}):
        return sum(explain_plan(df).count(f"/{table}.parquet]") for df in dfs)
