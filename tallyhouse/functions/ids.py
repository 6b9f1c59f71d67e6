"""Deterministic IDs and hash buckets derived from row keys, stable across retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    regexp_replace,
    substring,
    xxhash64,
)


def name_based_uuid(namespace: str, *key_cols: Column | str) -> Column:
    """Generate a name-based (version 3) UUID, unique per namespace and key."""
    digest = md5(concat_ws("\x1f", lit(namespace), *key_cols))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def hash_key64(text: Column | str) -> Column:
    """Return the absolute value of the MD5 digest's first 64 bits, read as a signed integer."""
    return F.abs(conv(substring(md5(text), 1, 16), 16, -10).cast("bigint"))


def hash_bucket(seed: str, key: Column | str, num_buckets: Column | int) -> Column:
    """Hash a key to a uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(lit(seed), key), lit(num_buckets))
