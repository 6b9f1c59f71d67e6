import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, parse_json
from pyspark.sql.types import DataType

from tallyhouse.functions import dates, documents, ids, money
from tests.support.rows import NOON
from tests.support.world import records


@pytest.fixture
def value_of(spark):
    return lambda column: records(
        spark.range(1, numPartitions=1).select(column.alias("v"))
    )[0]["v"]


@pytest.mark.parametrize(
    ("dividend", "divisor", "places", "quotient"),
    [
        ("1", "8", 2, "0.13"),
        ("-1", "8", 2, "-0.13"),
        ("5", "-2", 0, "-3"),
        ("4999999999999.99", "1000000000000000", 2, "0.00"),
        ("99999999999999999999.99", "0.01", 2, "9999999999999999999999"),
        ("1", "0", 2, None),
    ],
)
def test_safe_divide_avoids_double_rounding(
    value_of, dividend, divisor, places, quotient
):
    result = value_of(
        money.safe_divide(lit(Decimal(dividend)), lit(Decimal(divisor)), places)
    )
    assert result == (quotient and Decimal(quotient))


@pytest.mark.parametrize(
    ("amount", "posted"),
    [("5.435", "5.44"), ("-5.435", "-5.43"), ("-5.4350000001", "-5.44")],
)
def test_posting_amount_rounds_ties_toward_positive_infinity(value_of, amount, posted):
    assert value_of(money.round_posting_amount(lit(Decimal(amount)))) == Decimal(posted)


@pytest.mark.parametrize(
    ("until", "years"),
    [(date(2021, 2, 28), 0), (date(2021, 3, 1), 1), (date(2018, 3, 1), -1)],
)
def test_full_years_between_handles_leap_day(value_of, until, years):
    assert (
        value_of(dates.full_years_between(lit(date(2020, 2, 29)), lit(until))) == years
    )


def test_name_based_uuid_preserves_composite_key_boundaries(value_of):
    first_id, second_id = (
        ids.name_based_uuid("n", lit(a), lit(b)) for a, b in [(1, 23), (12, 3)]
    )
    assert value_of(first_id) != value_of(second_id)


def test_with_json_object_accepts_only_a_single_valid_object(spark):
    # The malformed JSON strings are synthetic test data.
    valid = ['{"a": 1}', ' \n{"a": 0, "a": 1} ']
    invalid = [
        None,
        "",
        "[]",
        '"{}"',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 5',
        "{'a': 1}",
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )
    parsed_df = documents.with_json_object(input_df, "text", "doc").filter(
        "doc IS NOT NULL"
    )
    assert sorted(
        parsed_df.select("text", documents.json_contains("doc", a=1)).collect()
    ) == sorted((text, True) for text in valid)


@pytest.mark.parametrize(
    ("text", "data_type", "expected"),
    [
        ("1.005", "decimal(4,2)", Decimal("1.01")),
        ("-1.005e1", "decimal(4,1)", Decimal("-10.1")),
        ("99.995", "decimal(4,2)", None),
        ('"1"', "decimal(4,2)", None),
        ("1.0", "bigint", None),
        ('"true"', "boolean", None),
        ("true", "string", "true"),
        ('"2024-06-30\\n"', "date", None),
        ('"2024-06-30T12:00:00Z"', "timestamp", NOON),
        ('"2024-06-30 12:00:00"', "timestamp", None),
    ],
)
def test_try_cast_variant_requires_matching_type_and_format(
    value_of, text, data_type, expected
):
    value = documents.try_cast_variant(
        parse_json(lit(text)), DataType.fromDDL(data_type)
    )
    assert value_of(value) == expected


def test_json_serialization_preserves_nulls_and_microseconds(value_of):
    timestamp = lit(NOON.replace(microsecond=7))
    serialized = value_of(documents.document(gone=lit(None).cast("int"), at=timestamp))
    assert json.loads(serialized) == {"gone": None, "at": "2024-06-30T12:00:00.000007Z"}
