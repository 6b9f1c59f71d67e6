"""A versioned table store that overlays committed job output on the input tables.

Parquet has no multi-table transactions, so a job writes to new directories and then commits one
small, numbered manifest listing the current directories of every table. Nothing is visible until
the manifest exists, so an interrupted job is safe to rerun. Files are never overwritten or deleted,
and the source directory is read-only. Each stored version of an input table tracks the source
files it has ingested, so files that arrive later are included on read.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.scratch import scratch_path, workspace, write_parquet
from tallyhouse.session import configure_session, run_concurrently
from tallyhouse.sources.inputs import Input
from tallyhouse.sources.schemas import (
    DECLARED_SCHEMAS,
    declared_types,
    stored_schema_of,
    stored_types,
)
from tallyhouse.sources.writes import Append, Declare, DropView, Replace, View, Write

UNDATED_PARTITION = "undated"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Table:
    """Table metadata: data directories, their day partitions if any, and ingested source files.

    Directory names start with the write's sequence number, so they sort in write order.
    """

    schema: dict
    writes: int = 0
    folders: Mapping[str, str | None] = field(default_factory=dict)
    day_of: str | None = None
    absorbed: str | None = None
    withdrawals: Sequence[str] = ()
    withdrawn_by: str | None = None
    readable: bool = True


class NotPopulatedError(RuntimeError):
    """A materialized report was read before its first refresh."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the store after this job opened it."""


def day_name(time: Column | str) -> Column:
    """Return the day partition value for a timestamp, or ``UNDATED_PARTITION`` if it is null."""
    return coalesce(to_date(time).cast("string"), lit(UNDATED_PARTITION))


class Warehouse:
    """A snapshot of the tables as of first access, plus writes committed through this instance.

    ``source`` holds the inputs as ``<table>.parquet``. Output is written to ``store``, which
    defaults to a new store in the cluster's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, source: str, store: str | None = None):
        self.spark = configure_session(spark)
        self.source = files.qualify_path(spark, str(source))
        self.store = files.qualify_path(
            spark, str(store or scratch_path(spark, "store"))
        )
        self.version = 0
        self._log = "_versions"
        self._tables: Mapping[str, _Table] = {}
        self._runs: Mapping[str, int] = {}
        self._inputs: dict[str, Input] = {}
        # Data directories are immutable, so their file listings can be cached across reads.
        self._listed = lru_cache(maxsize=32)(self._list)
        self.views: Mapping[str, View] = {}
        if store:
            self._catch_up()

    @property
    def position(self) -> str:
        """The current snapshot's identifier, unique across this store and its drafts."""
        return f"{self._log}/{self.version}"

    @property
    def stored_tables(self) -> list[str]:
        return sorted(self._tables)

    def readable_tables(self) -> list[str]:
        """List the input tables in the source directory and the populated stored tables."""
        inputs = {name for name in DECLARED_SCHEMAS if self._has_input(name)}
        return sorted(
            inputs | {name for name, table in self._tables.items() if table.readable}
        )

    def stores(self, name: str) -> bool:
        return name in self._tables

    def day_column(self, name: str) -> str | None:
        """Return the column used to partition a table by day, or None if it is unpartitioned."""
        return self._tables[name].day_of if self.stores(name) else None

    def write_count(self, name: str) -> int:
        """Return the number of writes committed to a table."""
        return self._tables[name].writes if self.stores(name) else 0

    def has_withdrawals(self, name: str) -> bool:
        return self.stores(name) and bool(self._tables[name].withdrawals)

    def finished(self, run: str, step: int = 0) -> bool:
        """Return whether the given step of a named run has been committed."""
        return self._runs.get(run, -1) >= step

    def read(self, name: str, days: Collection[str] | None = None) -> DataFrame:
        """Read a table or view. For a day-partitioned table, ``days`` selects the partitions."""
        if days is not None and self.day_column(name) is None:
            raise ValueError(f"{name} is not stored by day")
        if name in self.views:
            return self.views[name].evaluate(self)
        if not self.stores(name):
            return _cast_columns(self.read_source(name), stored_types(name))
        table = self._tables[name]
        if not table.readable:
            raise NotPopulatedError(f"{name} has not been populated; refresh it first")
        folders = [
            folder
            for folder, day in table.folders.items()
            if days is None or day in days
        ]
        day_filter = (
            lit(True) if days is None else day_name(table.day_of).isin(list(days))
        )
        return self._rows(name, folders, day_filter)

    def read_declared(self, name: str) -> DataFrame:
        """Read an input table's current rows with the declared types used in reports.

        A salary or balance that overflows its declared type fails any query that uses it.
        """
        if not self.stores(name):
            return self.read_source(name)
        return _cast_columns(self.read(name), declared_types(name))

    def read_if_stored(self, name: str) -> DataFrame | None:
        return self.read(name) if self.stores(name) else None

    def read_source(self, name: str) -> DataFrame:
        """Read an input table from its source files, ignoring any committed writes."""
        return self._input(name).rows

    def unseen(self, feed_df: DataFrame, key: str, log_table: str) -> DataFrame | None:
        """Return the feed rows whose key is not in ``log_table``, or None if all are logged."""
        if not self.stores(log_table):
            return feed_df
        # Feed keys are mostly increasing, so a range filter lets the scan skip most of a large log.
        min_key, max_key = feed_df.agg(F.min(key), F.max(key)).first()
        processed_keys_df = (
            self.read(log_table).select(key).filter(col(key).between(min_key, max_key))
        )
        unprocessed_df = feed_df.join(processed_keys_df, key, "left_anti")
        return None if unprocessed_df.isEmpty() else unprocessed_df

    def publish(
        self, writes: Mapping[str, Write], run: str | None = None, step: int = 0
    ) -> None:
        """Write tables concurrently, then commit them atomically along with the run's progress."""
        if not writes and not run:
            return
        views = self._views_after(writes)
        names = [
            name
            for name, write in writes.items()
            if not isinstance(write, View | DropView)
        ]
        tables = run_concurrently(
            self.spark, lambda name: self._write(name, writes[name]), names
        )
        self._commit(tables, {run: step} if run else {}, views)

    def consume(
        self,
        feed_df: DataFrame,
        key: str,
        log_table: str,
        build_writes: Callable[[DataFrame], Mapping[str, Write]],
    ) -> None:
        """Commit writes for unprocessed feed rows. The writes must log the keys in ``log_table``."""
        unprocessed_df = self.unseen(feed_df, key, log_table)
        if unprocessed_df is not None:
            with workspace(self.spark):
                self.publish(build_writes(unprocessed_df))

    def draft(self, run: str) -> "Warehouse":
        """Open an isolated branch for a multi-step run, resuming from its last commit if any."""
        draft = copy(self)
        draft._log = f"_drafts/{run}/from-{self.version}"
        draft._catch_up()
        return draft

    def adopt(self, draft: "Warehouse") -> None:
        """Atomically commit all of a draft's changes to this warehouse."""
        self._commit(draft._tables, draft._runs, draft.views)

    def _source_path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def _has_input(self, name: str) -> bool:
        is_cached = name in self._inputs
        return is_cached or (
            name in DECLARED_SCHEMAS
            and files.exists(self.spark, self._source_path(name))
        )

    def _input(self, name: str) -> Input:
        if name not in self._inputs:
            file_lists_dir = f"{self.store}/{name}/_absorbed"
            self._inputs.setdefault(
                name, Input(self.spark, name, self._source_path(name), file_lists_dir)
            )
        return self._inputs[name]

    def _rows(
        self, name: str, folders: Sequence[str], source_filter: Column
    ) -> DataFrame:
        """Read ``folders`` plus new source rows matching ``source_filter``, and apply tombstones."""
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        df = self._scan(name, folders, schema)
        new_source_df = (
            self._input(name).arrived_since(table.absorbed)
            if self._has_input(name)
            else None
        )
        if new_source_df is not None:
            base_df = new_source_df.filter(source_filter).withColumn("_file", lit(""))
            df = df.unionByName(base_df, allowMissingColumns=True)
        if table.withdrawals:
            key = table.withdrawn_by
            tombstones_df = self._scan(
                name, table.withdrawals, StructType([schema[key]])
            )
            is_deleted = (col(key) == col("_key")) & (col("_file") < col("_withdrawal"))
            df = df.join(
                tombstones_df.toDF("_key", "_withdrawal"), is_deleted, "left_anti"
            )
        return df.drop("_file")

    def _scan(self, name: str, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given directories, adding each row's file path as ``_file``."""
        if not folders:
            empty_df = self.spark.range(0).select(lit(None).cast(schema).alias("row"))
            return empty_df.select("row.*", lit("").alias("_file"))
        paths = tuple(f"{self.store}/{name}/{folder}" for folder in folders)
        return self._listed(paths, schema).select(
            "*", col("_metadata.file_path").alias("_file")
        )

    def _list(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _views_after(self, writes: Mapping[str, Write]) -> dict[str, View]:
        views = dict(self.views)
        for name, write in writes.items():
            is_table = self.stores(name) or name in DECLARED_SCHEMAS
            if is_table if isinstance(write, View | DropView) else name in views:
                raise ValueError(f"{name} cannot be both a table and a view")
            if isinstance(write, View):
                views[name] = write
            elif isinstance(write, DropView):
                del views[name]
        return views

    def _write(self, name: str, write: Replace | Append | Declare) -> _Table:
        """Write a table's new data directories and return its updated metadata."""
        sequence_number = self.write_count(name) + 1
        if isinstance(write, Declare):
            return _Table(
                _serialize_schema(write.schema),
                sequence_number,
                readable=write.readable,
            )
        df = _cast_columns(write.rows, stored_types(name))
        table = _Table(_serialize_schema(df.schema), day_of=write.day_of)
        if isinstance(write, Replace):
            table = self._absorbing(name, table)
        elif self.stores(name):
            table = self._tables[name]
        elif name in DECLARED_SCHEMAS:
            table = _Table(_serialize_schema(stored_schema_of(name)))
        df = df.to(StructType.fromJson(table.schema))

        if isinstance(write, Append):
            table = self._withdrawing(name, table, write.withdrawn, sequence_number)
            if replaced_days := list(write.replaced_days):
                # New source files are ingested in full, so also write their rows for other days.
                df = df.union(
                    self._rows(name, [], ~day_name(table.day_of).isin(replaced_days))
                )
                retained_folders = {
                    folder: day
                    for folder, day in table.folders.items()
                    if day not in replaced_days
                }
                table = self._absorbing(name, replace(table, folders=retained_folders))
        folder = _new_folder_name(sequence_number, "rows")
        new_folders = self._write_folders(
            name, folder, df, table.day_of, write.arranged
        )
        return replace(
            table, writes=sequence_number, folders={**table.folders, **new_folders}
        )

    def _absorbing(self, name: str, table: _Table) -> _Table:
        ingested_file_list = (
            self._input(name).absorb() if self._has_input(name) else None
        )
        return replace(table, absorbed=ingested_file_list)

    def _withdrawing(
        self, name: str, table: _Table, keys_df: DataFrame | None, sequence_number: int
    ) -> _Table:
        if keys_df is None or keys_df.isEmpty():
            return table
        # "keys" sorts before "rows", so tombstones do not delete rows added by the same write.
        folder, [key] = _new_folder_name(sequence_number, "keys"), keys_df.columns
        keys_df.write.parquet(f"{self.store}/{name}/{folder}")
        return replace(
            table, withdrawals=[*table.withdrawals, folder], withdrawn_by=key
        )

    def _write_folders(
        self,
        name: str,
        folder: str,
        df: DataFrame,
        partition_col: str | None,
        skip_rebalance: bool,
    ) -> dict:
        path = f"{self.store}/{name}/{folder}"
        if partition_col is None:
            write_parquet(df, path)
            return {folder: None}
        dated_df = df.withColumn("day", day_name(partition_col))
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        write_parquet(
            dated_df if skip_rebalance else dated_df.hint("rebalance", "day"),
            path,
            folder_per="day",
        )
        partitions = files.glob_names(self.spark, f"{path}/day=*")
        return {
            f"{folder}/{partition}": partition.removeprefix("day=")
            for partition in partitions
        }

    def _version_file(self, version: int) -> str:
        return f"{self.store}/{self._log}/{version:08d}.json"

    def _catch_up(self) -> None:
        """Load the latest manifest. Versions are contiguous, so exponential search finds it."""
        latest_version, stride = self.version, 1
        while stride:
            if files.exists(self.spark, self._version_file(latest_version + stride)):
                latest_version = latest_version + stride
                stride = stride * 2
            else:
                stride //= 2
        if latest_version > self.version:
            manifest = json.loads(
                files.read_text(self.spark, self._version_file(latest_version))
            )
            self._tables = {
                name: _Table(**table) for name, table in manifest["tables"].items()
            }
            self.views = {
                name: View(**view) for name, view in manifest["views"].items()
            }
            self._runs, self.version = manifest["runs"], latest_version

    def _commit(
        self,
        updated_tables: Mapping[str, _Table],
        completed_steps: Mapping[str, int],
        views: Mapping[str, View],
    ) -> None:
        tables = {**self._tables, **updated_tables}
        runs = {**self._runs, **completed_steps}
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "views": {name: asdict(view) for name, view in views.items()},
            "runs": runs,
        }
        try:
            files.write_text_atomic(
                self.spark, self._version_file(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.store} has changed; run the job again"
            ) from error
        self._tables, self._runs, self.views, self.version = (
            tables,
            runs,
            views,
            self.version + 1,
        )
        logger.info(
            "Published %s/%s with %s", self.store, self.position, sorted(updated_tables)
        )


def _new_folder_name(sequence_number: int, content_type: str) -> str:
    return f"{sequence_number:08d}-{content_type}-{uuid.uuid4().hex[:12]}"


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    casts = {name: col(name).cast(data_type) for name, data_type in types.items()}
    return df.withColumns(casts) if casts else df


def _serialize_schema(schema: StructType) -> dict:
    return schema.toNullable().jsonValue()
