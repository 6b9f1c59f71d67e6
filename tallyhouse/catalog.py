"""Discovery of the package's jobs and their reference SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``(spark, source, ...)`` functions in ``plans`` and ``streaming``, by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def get_reference_queries() -> dict[str, str]:
    """Map job names to DuckDB queries that define their expected output on an empty store."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }
