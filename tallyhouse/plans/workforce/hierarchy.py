"""Traverse management hierarchies of any depth, handling dangling references and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tallyhouse.functions.money import TOTAL, coalesce_zero
from tallyhouse.operators.graphs import sum_descendants, find_roots
from tallyhouse.sources.warehouse import Warehouse


def management_chains(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the root, depth and state of each employee's management chain.

    A chain is 'rooted' if it ends at an employee with no manager, 'broken' if it references a
    manager missing from the employee table, and a 'loop' if it reaches a cycle.
    """
    state = (
        when(isnull("top"), "loop").when(col("dangling"), "broken").otherwise("rooted")
    )
    return find_roots(_reporting_edges(Warehouse(spark, source, store))).select(
        col("node").alias("emp_id"),
        state.alias("state"),
        col("top").alias("top_emp_id"),
        col("depth").cast("int"),
    )


def manager_rollup(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Roll up the headcount and salaries of each manager's direct and indirect reports.

    Each employee is counted once per manager and never as their own report, even in a cycle.
    """
    edges = _reporting_edges(Warehouse(spark, source, store))
    metrics = {
        "total_reports": lit(1).cast("bigint"),
        "total_salaries": coalesce_zero("salary"),
    }
    direct_report_counts = (
        edges.filter("parent != node")
        .groupBy("parent")
        .count()
        .toDF("node", "direct_reports")
    )
    return (
        sum_descendants(edges.withColumns(metrics), list(metrics))
        .join(direct_report_counts, "node")
        .select(
            col("node").alias("emp_id"),
            "direct_reports",
            "total_reports",
            col("total_salaries").cast(TOTAL),
        )
    )


def _reporting_edges(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("employees").select(
        col("emp_id").alias("node"), col("manager_id").alias("parent"), "salary"
    )
