"""Intermediate tables written to shared storage so that they survive executor loss."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from tallyhouse.files import TempDirectory

LOCAL_SCRATCH_ENV_VAR = "TALLYHOUSE_LOCAL_SCRATCH"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)
_codec: ContextVar[str | None] = ContextVar("codec", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It uses the folder in the environment variable
    ``TALLYHOUSE_LOCAL_SCRATCH``, or else one inside its SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or f"{warehouse_dir}/_scratch"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary directory that is deleted on exit."""
    temp_dir = TempDirectory(spark, get_scratch_root(spark), "workspace")
    token = _workspace.set(temp_dir.path)
    try:
        yield
    finally:
        _workspace.reset(token)
        temp_dir.remove()


@contextmanager
def compressed_by(codec: str) -> Iterator[None]:
    """Override the compression codec for tables materialized or published inside the block."""
    token = _codec.set(codec)
    try:
        yield
    finally:
        _codec.reset(token)


def write_parquet(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write a new Parquet table with the active codec, partitioned by ``folder_per`` if given."""
    df.write.parquet(path, partitionBy=folder_per, compression=_codec.get())


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new path in the active workspace, or under the scratch root if there is none."""
    return TempDirectory(spark, _workspace.get() or get_scratch_root(spark), label).path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, optionally reading it back in another session.

    Writing Parquet preserves column pruning and gives the join planner actual sizes, whereas a
    checkpoint would compound size estimates on every loop iteration.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "pinned")
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or those matching ``where``, during the write."""
    observation = Observation()
    count_expr = count_if(lit(True) if where is None else where).alias("rows")
    return materialize(df.observe(observation, count_expr)), observation.get["rows"]
