"""Write operations that a job can commit to a named table or view."""

import pkgutil
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Replace:
    """Overwrite the whole table, partitioning it by the day of the ``day_of`` column if given.

    Partitioned writes are rebalanced by day first, unless ``arranged`` indicates that the rows
    are already distributed to produce well-sized files.
    """

    rows: DataFrame
    day_of: str | None = None
    arranged: bool = False


@dataclass(frozen=True)
class Append:
    """Append rows to a table, overwriting any day partitions listed in ``replaced_days``.

    ``withdrawn`` is a single column of keys whose earlier rows are deleted. The keys are written as
    tombstones, which are applied on read until the table is next overwritten or compacted.
    """

    rows: DataFrame
    day_of: str | None = None
    replaced_days: Collection[str] = ()
    withdrawn: DataFrame | None = None
    arranged: bool = False


@dataclass(frozen=True)
class Declare:
    """Create an empty table. If ``readable`` is false, reads fail until it is overwritten."""

    schema: StructType
    readable: bool = True


@dataclass(frozen=True)
class View:
    """A view defined by a report function in this package and its options, evaluated on each read.

    The function takes a warehouse. Options must be JSON values, except for an ``as_of`` datetime.
    """

    report: str
    options: Mapping[str, object]

    @classmethod
    def of(cls, report_fn: Callable[..., DataFrame], **options: object) -> "View":
        if "as_of" in options:
            options["as_of"] = options["as_of"].isoformat()
        return cls(f"{report_fn.__module__}:{report_fn.__name__}", options)

    def evaluate(self, warehouse, as_of: datetime | None = None) -> DataFrame:
        """Run the report on current data. ``as_of`` overrides its stored business time, if any."""
        # The function name is read from the store, so validate it to prevent arbitrary code execution.
        module, _, name = self.report.partition(":")
        is_in_package = module.startswith("tallyhouse.") and name.isidentifier()
        if (
            not is_in_package
            or (report_fn := pkgutil.resolve_name(self.report)).__module__ != module
        ):
            raise ValueError(f"{self.report} is not a report of this package")
        options = dict(self.options)
        if "as_of" in options:
            options["as_of"] = as_of or datetime.fromisoformat(options["as_of"])
        return report_fn(warehouse, **options)


@dataclass(frozen=True)
class DropView:
    """Drop a view. Tables cannot be dropped."""


Write = Replace | Append | Declare | View | DropView
