"""Helpers for streaming a table's source files and committing each micro-batch exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.schemas import schema_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Write

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000


def read_source_stream(
    warehouse: Warehouse, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a source table as a stream with its declared schema."""
    # Use a glob so that the path can match either a single file or a directory of incoming files.
    path = f"{warehouse.source}/{{{table}.parquet}}"
    reader = warehouse.spark.readStream.schema(schema_of(table))
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def run_micro_batches(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    build_writes: Callable[[DataFrame], Mapping[str, Write]],
    trigger_interval: str | None = None,
) -> None:
    """Run a streaming query and commit the writes for each micro-batch.

    The query stops after processing the available data unless ``trigger_interval`` is set.
    The batch ID is committed along with its tables, so a batch that Spark replays after a restart
    is not written twice. The stream's checkpoint is kept in the store.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark):
            # Replayed batches must still be evaluated so that Spark advances its own state.
            materialized_df = materialize(batch_df, spark)
            if not warehouse.finished(name, batch_id):
                warehouse.publish(
                    build_writes(materialized_df), run=name, step=batch_id
                )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.store}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    if not warehouse.finished(name):
        # No files have arrived yet, so create the output tables from an empty batch.
        warehouse.publish(build_writes(spark.createDataFrame([], stream_df.schema)))
