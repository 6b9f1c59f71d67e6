import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import constraints
from tallyhouse.operators.constraints import Check, ForeignKey, Unique
from tests.support.world import by_key


@pytest.fixture
def stays(spark):
    return spark.createDataFrame(
        [
            (1, "a", 1, 11),
            (2, "a", 1, 2),
            (3, "a", 1, 3),
            (4, "a", None, None),
            (5, "a", None, 1),
            (6, "b", 9, 1),
        ],
        "id int, guest string, room int, nights int",
    )


def first_failures_by_id(df, *rules) -> dict:
    return by_key(
        constraints.with_first_violation(df, rules).dropna(subset="rule"), "id", "rule"
    )


@pytest.mark.parametrize(
    ("options", "duplicates"),
    [
        ({"order": "id"}, [3]),
        ({"order": "id", "refused_rows_claim": True}, [2, 3]),
        ({}, [2, 3]),
    ],
)
def test_unique_options_determine_which_rows_are_duplicates(stays, options, duplicates):
    rules = Unique("once", ["guest", "room"], **options), Check(
        "short", col("nights") <= 10
    )
    assert first_failures_by_id(stays, *rules) == {
        1: "short",
        **dict.fromkeys(duplicates, "once"),
    }


def test_primary_key_detects_conflicts_with_existing_rows(spark, stays):
    rules = constraints.primary_key(
        "room", order="id", existing=spark.sql("SELECT 9 AS room")
    )
    assert first_failures_by_id(stays, *rules) == {
        **dict.fromkeys([2, 3, 6], "primary_key"),
        **dict.fromkeys([4, 5], "room_required"),
    }


def test_every_violation_is_listed_and_counted(spark, stays):
    rules = [
        Check("longer_than_room_number", col("nights") > col("room")),
        ForeignKey("room_exists", "room", spark.sql("SELECT 1")),
        *constraints.max_length_checks(guest=1),
    ]
    violations_df = constraints.violations(stays, rules)
    assert sorted(violations_df.select("id", "sqlstate").collect()) == [
        (6, "23503"),
        (6, "23514"),
    ]
    assert by_key(
        constraints.summarize_violations(violations_df, rules),
        "rule",
        "violations",
        "can_be_added",
    ) == {
        "longer_than_room_number": (1, False),
        "room_exists": (1, False),
        "guest_length": (0, True),
    }
