"""Co-bucketed tables with salted keys, for shuffle-free joins on skewed data.

Spark assigns each bucket to one task, so no key may dominate a bucket. The tables are therefore
bucketed by ``share``, the join key combined with a salt. A skewed key gets as many salt values as
it needs, and its parent row is replicated for each. All other keys use salt 0.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.joins import bucketed_lookup_join, lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import View

BUCKET_ROWS = 5_000_000
# The upper bound is Spark's default maximum number of buckets.
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000
# Each salted key holds at most about 1 / PARTS_PER_BUCKET of an average bucket's rows.
PARTS_PER_BUCKET = 8


def with_salted_keys(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    row_id_col: str,
    buckets: int = 0,
) -> tuple[DataFrame, DataFrame, int]:
    """Add the salted key ``share`` to parents, keyed by their first column, and their children.

    Parents also get ``part`` (the salt) and ``parts`` (the salt count). Returns both DataFrames
    and the number of buckets, which is derived from the child row count unless given.
    """
    child_count = children.count()
    buckets = buckets or min(max(child_count // BUCKET_ROWS, MIN_BUCKETS), MAX_BUCKETS)
    required_salts = ceil(count("*") * buckets * PARTS_PER_BUCKET / max(child_count, 1))
    skewed_keys = materialize(
        children.groupBy(join_key)
        .agg(required_salts.alias("parts"))
        .filter("parts > 1")
    )
    num_salts = coalesce("parts", lit(1))
    parent_key = parents.columns[0]
    parents = (
        bucketed_lookup_join(
            parents, skewed_keys.withColumnRenamed(join_key, parent_key), parent_key
        )
        .withColumn("parts", num_salts)
        .withColumn("part", explode(sequence(lit(0), num_salts - 1)))
        .withColumn("share", salted_key(col(parent_key), col("part")))
    )
    salted_child_key = salted_key(col(join_key), pmod(xxhash64(row_id_col), num_salts))
    children = lookup_join(
        children, skewed_keys, join_key, match_nulls=True
    ).withColumn("share", salted_child_key)
    return parents, children.drop("parts"), buckets


def salted_key(key: Column | str, salt: Column | int) -> Column:
    return concat_ws("#", lit(key), lit(salt))


def save_bucketed(house: Warehouse, name: str, df: DataFrame, buckets: int) -> View:
    """Write one sorted file per bucket. The table is visible once the view is published."""
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(buckets, "share")
        .write.bucketBy(buckets, "share")
        .sortBy("share")
        .option("path", f"{house.store}/_buckets/{table}")
        .saveAsTable(table, format="parquet")
    )
    return View.of(
        bucketed_table, table=table, columns=df.schema.toDDL(), buckets=buckets
    )


def bucketed_table(
    house: Warehouse, table: str, columns: str, buckets: int
) -> DataFrame:
    """Read a bucketed table, first registering it in the session catalog if needed."""
    path = f"{house.store}/_buckets/{table}".replace("\\", "\\\\").replace("'", "\\'")
    house.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet
            CLUSTERED BY (share) SORTED BY (share) INTO {buckets} BUCKETS LOCATION '{path}'"""
    )
    return house.spark.table(table)
