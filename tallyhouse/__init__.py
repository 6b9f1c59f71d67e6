"""Spark jobs for a multi-currency bank and its workforce."""

from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
