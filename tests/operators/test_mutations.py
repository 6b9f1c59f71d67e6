import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.operators import mutations
from tallyhouse.operators.cascade import Deletable, Restrict, delete_with_dependants
from tests.support.world import by_key


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        [(1, 5, 50), (2, None, 60), (3, 7, None)], "id int, a int, b int"
    )


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, table):
    insertion = mutations.insert(
        table, spark.sql("SELECT 4 AS id, NULL AS a"), {"a": 1, "b": 2}
    )
    assert by_key(insertion.returning("new.*"), "id", "a", "b") == {4: (None, 2)}
    assert insertion.table.count() == 4


def test_update_uses_old_values_and_skips_rows_with_null_condition(table):
    swap = mutations.update(table, {"a": col("b"), "b": col("a")}, col("a") < 6)
    assert by_key(swap.table, "id", "a", "b") == {
        1: (50, 5),
        2: (None, 60),
        3: (7, None),
    }
    assert swap.returning("action", "old.a", "new.a").collect() == [("UPDATE", 5, 50)]


def test_update_rounds_fractional_values_for_integer_columns(table):
    halved_df = mutations.update(
        table, {"a": expr("a * 0.5"), "b": expr("a * -0.5")}
    ).table
    assert by_key(halved_df, "id", "a", "b") == {
        1: (3, -3),
        2: (None, None),
        3: (4, -4),
    }


@pytest.mark.parametrize(("unmatched_too", "unmatched"), [(False, 60), (True, None)])
def test_update_from_another_table(spark, table, unmatched_too, unmatched):
    source_df = spark.sql("SELECT 1 AS id, 9 AS fresh")
    update = mutations.update_from(
        table, source_df, "id", {"b": col("fresh")}, unmatched_too
    )
    assert by_key(update.table, "id", "b") == {1: 9, 2: unmatched, 3: None}


@pytest.mark.parametrize("unmatched_too", [False, True])
def test_update_from_fails_on_duplicate_source_keys(spark, table, unmatched_too):
    source_df = spark.sql("SELECT 1 AS id, explode(array(8, 9)) AS fresh")
    update = mutations.update_from(
        table, source_df, "id", {"b": col("fresh")}, unmatched_too
    )
    with pytest.raises(Exception, match="several rows for id 1"):
        update.table.collect()


def test_delete_keeps_rows_with_null_condition(table):
    deletion = mutations.delete(table, col("a") > 6)
    assert by_key(deletion.table, "id").keys() == {1, 2}
    assert by_key(deletion.returning("old.*"), "id").keys() == {3}


def test_add_column_rejects_existing_column(table):
    with pytest.raises(ValueError, match="already exists"):
        mutations.add_column(table, "a", "int")


def test_delete_cascades_through_all_levels_unless_leaf_is_restricted(spark):
    orders_df = spark.createDataFrame([(1,), (2,), (3,)], "order_id int")
    lines_df = spark.createDataFrame(
        [(10, 1), (11, 1), (20, 2), (30, 3)], "line_id int, order_id int"
    )
    parcels_df = spark.createDataFrame(
        [(100, 10), (200, 20)], "parcel_id int, line_id int"
    )
    claims_df = spark.createDataFrame(
        [(200, 200), (None, 200), (None, None)], "lost int, sent int"
    )

    parcels_spec = Deletable(
        "parcels",
        parcels_df,
        "parcel_id",
        [Restrict(claims_df, claims_df.columns)],
        "line_id",
    )
    lines_spec = Deletable("lines", lines_df, "line_id", [parcels_spec], "order_id")
    targets_df = spark.createDataFrame([(1,), (1,), (2,), (9,)], "order_id int")
    outcomes_df, deletions = delete_with_dependants(
        Deletable("orders", orders_df, "order_id", [lines_spec]), targets_df
    )

    assert by_key(
        outcomes_df, "order_id", "outcome", "cascaded_rows", "blocking_rows"
    ) == {
        1: ("deleted", 3, 0),
        2: ("blocked", 2, 2),
        9: ("not_found", 0, 0),
    }
    remaining_ids = {
        name: {row[0] for row in deletion.table.collect()}
        for name, deletion in deletions.items()
    }
    assert remaining_ids == {"orders": {2, 3}, "lines": {20, 30}, "parcels": {200}}
