"""Strict JSON parsing and lossless serialization.

Documents are parsed as variants, which distinguish a missing key from null and the number 5 from
the string "5". Spark's casts are lenient, so each value's format is validated before casting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    is_variant_null,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# ISO 8601, with or without separators. Seconds and offset minutes are optional.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a parsed variant column, null unless the input is exactly one valid JSON object."""
    return _with_parsed_json(
        df, input_col, output_col, opening="{", data_type="variant"
    )


def with_json_array(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a parsed array column, null unless the input is exactly one valid JSON array."""
    return _with_parsed_json(
        df, input_col, output_col, opening="[", data_type="array<variant>"
    )


def _with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, opening: str, data_type: str
) -> DataFrame:
    # Spark's parser ignores trailing content after the first value. Wrap the input as
    # "[input, sentinel]": the sentinel is the second element only if the input is a single value.
    sentinel = xxhash64(input_col)
    wrapped = try_parse_json(concat(lit("["), input_col, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    has_opening = col(input_col).rlike(rf"\A\s*\{opening}")
    value = when(
        is_single_value & has_opening, try_variant_get("_sealed", "$[0]", data_type)
    )
    return (
        df.withColumn("_sealed", wrapped).withColumn(output_col, value).drop("_sealed")
    )


def member(document: Column | str, key: str) -> Column:
    """Extract a top-level field. The result is SQL null only if the key is missing."""
    return try_variant_get(document, f'$["{key}"]', "variant")


def is_present(value: Column) -> Column:
    """Check whether a value is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_object(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string,variant>").isNotNull()


def matches_type(value: Column, data_type: DataType) -> Column:
    """Check whether a present value's format matches ``data_type``. Any value is a valid string."""
    if isinstance(data_type, StringType):
        return lit(True)
    if isinstance(data_type, DateType):
        return value.cast("string").rlike(rf"\A{_DATE_PATTERN}\z")
    if isinstance(data_type, TimestampType):
        return value.cast("string").rlike(_TIMESTAMP_PATTERN)
    variant_type = schema_of_variant(value)
    if isinstance(data_type, BooleanType):
        return variant_type == "BOOLEAN"
    if isinstance(data_type, IntegralType):
        return variant_type == "BIGINT"
    if isinstance(data_type, FractionalType):
        return substring_index(variant_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if it is null, malformed or out of range."""
    text = value.cast("string")
    if isinstance(data_type, TimestampType):
        normalized = regexp_replace(
            text, _TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
        )
        text = replace(normalized, lit(":."), lit(":00."))
    return when(matches_type(value, data_type), text.try_cast(data_type))


def json_contains(document: Column | str, **pairs: str | int | bool | None) -> Column:
    """Check whether an object has all the given top-level keys with matching types and values."""
    all_match = lit(True)
    for key, value in pairs.items():
        expected_json = (
            lit("null") if value is None else to_json(lit(value).cast("variant"))
        )
        all_match &= to_json(member(document, key)).eqNullSafe(expected_json)
    return all_match


def to_json_text(record: Column | str) -> Column:
    """Serialize a struct to JSON, preserving null fields and microsecond precision."""
    return to_json(record, _WRITE_OPTIONS)


def document(*columns: str, **values: Column) -> Column:
    """Build a JSON object from existing columns and named expressions, using the names as keys."""
    return to_json_text(
        struct(*columns, *[value.alias(key) for key, value in values.items()])
    )


def collect_ordered_list(item: Column, position_col: str, condition: Column) -> Column:
    """Aggregate a group's matching items into an array ordered by position; empty if none match.

    Intended for reassembling an array that was exploded from a single row.
    """
    entries = collect_list(when(condition, struct(position_col, item.alias("item"))))
    return sort_array(entries)["item"]
