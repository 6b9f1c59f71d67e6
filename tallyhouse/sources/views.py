"""Named reports: views, which are evaluated on each read, and materialized reports.

Both persist in the store, so later sessions can query them with ``Warehouse.read`` or ad-hoc SQL.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import require_unique
from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Declare, DropView, Replace, View


def define_views(warehouse: Warehouse, views: Mapping[str, View]) -> None:
    """Create or replace views, skipping those whose definition is unchanged."""
    warehouse.publish(
        {
            name: view
            for name, view in views.items()
            if warehouse.views.get(name) != view
        }
    )


def publish_view(
    warehouse: Warehouse,
    name: str,
    report_fn: Callable[..., DataFrame],
    **options: object,
) -> DataFrame:
    """Define a view as ``report_fn(warehouse, **options)`` and read it back by name."""
    define_views(warehouse, {name: View.of(report_fn, **options)})
    return warehouse.read(name)


def rename_view(warehouse: Warehouse, name: str, new_name: str) -> None:
    if new_name in warehouse.views:
        raise ValueError(f"There already is a view named {new_name}")
    warehouse.publish({new_name: warehouse.views[name], name: DropView()})


def drop_view(warehouse: Warehouse, name: str) -> None:
    warehouse.publish({name: DropView()})


def define_report(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Register a materialized report without populating it. Reads fail until it is refreshed."""
    if not warehouse.stores(name):
        warehouse.publish({name: Declare(df.schema, readable=False)})


def refresh_report(
    warehouse: Warehouse, name: str, df: DataFrame, unique_key: Sequence[str] = ()
) -> DataFrame:
    """Refresh a materialized report and return the stored result.

    Readers see the previous version until the new rows are fully written and, if ``unique_key``
    is given, have passed the uniqueness check.
    """
    with workspace(warehouse.spark):
        if unique_key:
            df = materialize(df)
            require_unique(df, unique_key)
        warehouse.publish({name: Replace(df)})
    return warehouse.read(name)
