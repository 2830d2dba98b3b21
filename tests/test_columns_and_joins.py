"""Tests for column selection, unions, label splits and joins."""

import pytest
from pyspark.sql.types import NumericType

from creditloom.operators.columns import (
    find_columns,
    prefix_columns,
    sentinels_to_null,
    split_by_label,
    union_by_name,
)
from creditloom.operators.joins import (
    distinct_keys,
    join_all,
    join_wide,
    left_join_lookup,
    filter_recently_active,
    semi_join,
)
from creditloom.session import create_local_dataframe
from tests.support import assert_rows_equal, assert_tables_equal, get_final_plan


@pytest.fixture
def payments(spark):
    rows = [(1, -2000), (1, -100), (1, -100), (2, -2000), (None, -1), (3, None)]
    return create_local_dataframe(spark, rows, "loan int, day int")


def test_columns_are_found_by_name_and_type(spark):
    df = create_local_dataframe(
        spark, [], "id bigint, flag_a int, flag_b string, amount double"
    )
    assert find_columns(df, containing="flag") == ["flag_a", "flag_b"]
    assert find_columns(df, of_type=NumericType, exclude=["id"]) == ["flag_a", "amount"]
    assert prefix_columns(df, "p_", keep=["id"]).columns == [
        "id",
        "p_flag_a",
        "p_flag_b",
        "p_amount",
    ]


def test_split_by_label_separates_unioned_train_and_test_rows(spark):
    train_df = create_local_dataframe(
        spark, [(1, 0, 365243)], "id int, target int, day int"
    )
    test_df = create_local_dataframe(spark, [(0, 2)], "day int, id int")
    labelled_df, unlabelled_df = split_by_label(
        sentinels_to_null(union_by_name([train_df, test_df]), {"day": 365243}), "target"
    )
    assert_rows_equal(labelled_df, [(1, 0, None)])
    assert_rows_equal(unlabelled_df, [(2, None, 0)])


def test_lookup_join_keeps_all_rows_and_never_matches_null_keys(spark, payments):
    terms_df = create_local_dataframe(
        spark, [(1, 12), (None, 99), (4, 6)], "loan int, term int"
    )
    expected = [(1, 12)] * 3 + [(2, None), (3, None), (None, None)]
    assert_rows_equal(
        left_join_lookup(payments, terms_df, ["loan"]).drop("day"), expected
    )
    with pytest.raises(ValueError, match="repeated column names: day"):
        left_join_lookup(payments, payments, ["loan"])


def test_semi_join_does_not_duplicate_rows(spark, payments):
    loans_df = create_local_dataframe(spark, [(1,), (2,), (4,), (None,)], "loan int")
    assert_rows_equal(distinct_keys(payments, ["loan"], "day > -1000"), [(1,), (None,)])
    assert_rows_equal(semi_join(loans_df, payments, ["loan"], "day > -1000"), [(1,)])


def test_filter_recently_active_keeps_full_history_of_active_keys(payments):
    assert_rows_equal(
        filter_recently_active(payments, ["loan"], "day", -100),
        [(1, -2000), (1, -100), (1, -100)],
    )


def test_join_wide_matches_join_all(spark):
    base_df = create_local_dataframe(
        spark, [(1, "a"), (2, None), (3, "c")], "id int, name string"
    )
    other_dfs = [
        create_local_dataframe(spark, [(1, 0.5), (9, 9)], "id int, `12.x` double"),
        create_local_dataframe(spark, [(2, 7)], "id int, n int"),
    ]
    assert_tables_equal(
        join_wide(base_df, other_dfs, "id"), join_all(base_df, other_dfs, "id")
    )
    assert_rows_equal(
        join_wide(base_df, other_dfs, "id"),
        [(1, "a", 0.5, None), (2, None, None, 7), (3, "c", None, None)],
    )


def test_join_wide_unpacks_and_derives_columns_in_one_projection(spark):
    base_df = create_local_dataframe(
        spark,
        [(1, 2.0, "a"), (2, 4.0, None), (None, 5.0, "c")],
        "id int, x double, `a.b` string",
    )
    other_df = create_local_dataframe(
        spark, [(1, 3), (1, None), (None, 9)], "id int, y int"
    )
    joined_df = join_wide(base_df, [other_df], "id", {"share": "y / x"})
    assert joined_df.columns == ["id", "x", "a.b", "y", "share"]
    unmatched_rows = [(2, 4, None, None, None), (None, 5, "c", None, None)]
    assert_rows_equal(
        joined_df, [(1, 2, "a", 3, 1.5), (1, 2, "a", None, None), *unmatched_rows]
    )
    post_join_plan = get_final_plan(joined_df).split("Join")[0]
    assert (
        post_join_plan.count("Project") == 1
        and post_join_plan.count("coalesce(_table_1") == 1
    )
    with pytest.raises(ValueError, match="repeated column names: x"):
        join_wide(base_df, [other_df], "id", {"X": "y"})
