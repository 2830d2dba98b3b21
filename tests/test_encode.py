"""Tests for one-hot encoding, category shares and label encoding."""

import pyarrow.parquet as pq
import pytest

from creditloom.jobs.pos import pos_features
from creditloom.operators import encode
from creditloom.operators.encode import (
    apply_label_codes,
    compute_category_frequencies,
    infer_indicators,
    fit_label_codes,
    one_hot_encode,
    build_share_maps,
)
from creditloom.session import create_local_dataframe
from tests.support import assert_rows_equal, get_final_plan, write_inputs


def make_category_df(spark, *values):
    return create_local_dataframe(spark, list(enumerate(values)), "id int, kind string")


def test_indicators_are_sorted_and_colliding_names_get_suffixes(spark):
    encoded_df, indicators = one_hot_encode(
        make_category_df(spark, "a b", None, "A_b", "nan")
    )
    assert [indicator.value for indicator in indicators] == ["A_b", "a b", "nan", None]
    assert encoded_df.columns == [
        "id",
        "kind_a_b",
        "kind_a_b_2",
        "kind_nan_2",
        "kind_nan",
    ]
    assert_rows_equal(
        encoded_df, [(0, 0, 1, 0, 0), (1, 0, 0, 0, 1), (2, 1, 0, 0, 0), (3, 0, 0, 1, 0)]
    )


def test_null_indicator_is_optional(spark):
    encoded_df, _ = one_hot_encode(
        make_category_df(spark, "a", None), null_indicator=False
    )
    assert_rows_equal(encoded_df, [(0, 1), (1, 0)])


def test_expected_category_reserves_column_name_even_when_absent(spark):
    indicators = infer_indicators(
        build_share_maps(make_category_df(spark, "APPROVED"), "id", ["kind"]),
        {"kind": ["Approved"]},
    )
    name_by_value = {indicator.value: indicator.name for indicator in indicators}
    assert name_by_value == {"Approved": "kind_approved", "APPROVED": "kind_approved_2"}


def test_share_maps_are_sparse_for_high_cardinality_columns(spark):
    share_maps_df = build_share_maps(
        make_category_df(spark, *(f"v{index}" for index in range(12_000))),
        "id",
        ["kind"],
    )
    assert (
        share_maps_df.columns == ["id", "kind"]
        and share_maps_df.where("size(kind) != 1").isEmpty()
    )
    assert len(infer_indicators(share_maps_df, {})) == 12_000


def test_all_shares_are_written_for_high_cardinality_columns(spark, tmp_path):
    base_row = {"sk_id_prev": 1, "months_balance": -1}
    balance_rows = [
        {**base_row, "sk_id_curr": index % 2, "name_contract_status": f"s{index}"}
        for index in range(2000)
    ]
    pos_features(
        spark, write_inputs(tmp_path, pos_cash_balance=balance_rows), str(tmp_path)
    )
    for row in pq.read_table(tmp_path / "pos_features.parquet").to_pylist():
        shares = [
            row[f"pos_name_contract_status_s{index}_mean"] for index in range(2000)
        ]
        assert shares == [
            0.001 * (index % 2 == row["sk_id_curr"]) for index in range(2000)
        ]


def test_share_denominator_includes_nulls(spark):
    df = create_local_dataframe(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (1, None), (2, None)],
        "id int, kind string",
    )
    assert_rows_equal(
        compute_category_frequencies(df, ["id"], ["kind"]),
        [(1, "kind", "a", 2, 0.5), (1, "kind", "b", 1, 0.25)],
    )


def test_label_codes_are_assigned_in_order_of_first_appearance(spark, either_plan):
    codes_df = fit_label_codes(
        make_category_df(spark, None, "f", "e", "f", "d", "c", "b", "a").repartition(3),
        ["kind"],
        "id",
    )
    expected = [
        (-1, None, 1),
        (0, "f", 2),
        *((code, value, 1) for code, value in enumerate("edcba", 1)),
    ]
    assert_rows_equal(codes_df.drop("column_name"), expected)


@pytest.mark.parametrize("inlined", [1000, 1])
def test_unseen_categories_are_encoded_as_missing(spark, monkeypatch, inlined):
    monkeypatch.setattr(encode, "MAX_INLINED_CODES", inlined)
    codes_df = fit_label_codes(
        make_category_df(spark, "it's", None, "a"), ["kind"], "id"
    )
    encoded_df = apply_label_codes(
        make_category_df(spark, "a", "A", None, "it's"), codes_df, ["kind"]
    )
    assert_rows_equal(encoded_df, [(0, 1), (1, -1), (2, -1), (3, 0)])


def test_share_maps_are_built_only_after_last_shuffle(spark):
    df = spark.range(12, numPartitions=3).selectExpr(
        "id % 2 AS key", "string(id % 4) AS kind"
    )
    share_maps_df = build_share_maps(df, "key", ["kind"])
    assert "collect_list" not in get_final_plan(share_maps_df).split("Exchange", 1)[1]
    assert dict(share_maps_df.collect()) == {
        0: {"0": 0.5, "2": 0.5},
        1: {"1": 0.5, "3": 0.5},
    }
