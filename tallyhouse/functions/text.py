"""Column expressions for names, labels and string templates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    when,
)


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space; null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def fill_template(template: str, *columns: str) -> Column:
    """Replace each ``%s`` placeholder with a column value, treating nulls as empty strings."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in columns]
    return format_string(template, *values)


def explode_condition_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode to one row per condition, with its label if it is true and null otherwise."""
    return explode(array(*[when(cond, label) for label, cond in conditions.items()]))
