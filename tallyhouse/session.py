"""SparkSession setup and the configuration that jobs require for correct results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Business dates are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike Spark's default encoding, this one lets timestamp filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, which parsing many JSON columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Larger jobs generate more than the default 100 classes, and streams rerun them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on disk so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured SparkSession. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, including one created externally."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``func`` on each item in a thread pool, so small independent jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
