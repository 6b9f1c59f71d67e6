"""Effective privileges derived from the GRANT and REVOKE log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, when

from tallyhouse.operators.graphs import shortest_paths
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

# Privileges that GRANT ALL and REVOKE ALL expand to.
ALL_PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE"]


def effective_privileges(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute each principal's object privileges, whether direct or inherited through roles.

    Only the latest statement for a membership or privilege applies. ``hops`` is 0 for a direct
    grant; a higher value means it is inherited, so revoking it from that principal has no effect.
    """
    log = Warehouse(spark, source, store).read("grant_log")
    memberships = materialize(
        _active_grants(log.filter("role_name IS NOT NULL"), "grantee", "role_name")
    )

    grant_cols = ("object_name", "privilege")
    privilege = col("privilege")
    expanded = when(privilege == "ALL", lit(ALL_PRIVILEGES)).otherwise(array(privilege))
    statements = log.filter(
        "role_name IS NULL AND object_name IS NOT NULL AND privilege IS NOT NULL"
    ).withColumn("privilege", explode(expanded))
    grants = materialize(_active_grants(statements, "grantee", *grant_cols))

    direct = grants.select(
        col("grantee").alias("principal"), *grant_cols, lit(0).alias("hops")
    )

    def resolve_privileges(paths: DataFrame, role_grants: DataFrame) -> DataFrame:
        """Combine direct grants with those inherited from roles reachable through ``paths``."""
        inherited = (
            paths.toDF("member", "principal", "steps")
            .join(role_grants, "principal")
            .select("member", *grant_cols, col("hops") + col("steps"))
        )
        return (
            direct.union(inherited)
            .groupBy("principal", *grant_cols)
            .agg(F.min("hops").alias("hops"))
        )

    # Traverse only the small role graph, then join the many users to their direct roles once.
    roles = memberships.select(col("role_name").alias("grantee")).distinct()
    role_edges = memberships.join(roles, "grantee", "left_semi").toDF(
        "source", "target"
    )
    role_privileges = materialize(
        resolve_privileges(shortest_paths(role_edges), direct)
    )
    return resolve_privileges(memberships.withColumn("steps", lit(1)), role_privileges)


def _active_grants(statements: DataFrame, *key_cols: str) -> DataFrame:
    """Return the keys whose latest statement is a GRANT."""
    return (
        statements.groupBy(*key_cols)
        .agg(max_by(col("action") == "GRANT", "seq").alias("granted"))
        .filter("granted")
        .drop("granted")
    )
