"""Tests for scalar SQL expressions against hand-computed values."""

from itertools import accumulate
from math import inf

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.functions.arithmetic import (
    clip_at_zero,
    days_between,
    product,
    safe_divide,
    weighted_sum,
)
from creditloom.functions.arrays import array_literal, cumulative_sum
from creditloom.functions.conditions import (
    bucketize,
    null_safe_not_equals,
    null_safe_equals,
    flag,
    sentinel_to_null,
)
from creditloom.functions.names import make_unique_names, literal, sanitize_name, quote
from creditloom.functions.ordering import (
    ABOVE_INT_MAX,
    BELOW_INT_MIN,
    double_to_sortable_long,
    pack_int_pair,
    pack_rank_and_id,
    unpack_second_int,
)
from creditloom.functions.rowwise import (
    row_kurtosis,
    row_max,
    row_mean,
    row_median,
    row_min,
    row_sum,
    row_variance,
)
from creditloom.session import create_local_dataframe

ABC = ["a", "b", "c"]
INT_BOUNDARIES = [-(2**31), -1, 0, 1, 2**31 - 1]


def evaluate(spark, sql, rows, schema="a double, b double"):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema).selectExpr(sql).collect()
    ]


def test_safe_divide_never_raises_or_returns_nan(spark):
    pairs = [
        (1, 4),
        (1, 0),
        (-1, 0),
        (1, -0.0),
        (0, 0),
        (None, 0),
        (1, None),
        (inf, inf),
        (inf, 0),
        (1, inf),
    ]
    assert evaluate(spark, safe_divide("a", "b"), pairs) == [
        0.25,
        inf,
        -inf,
        inf,
        None,
        None,
        None,
        None,
        inf,
        0,
    ]


def test_safe_divide_can_return_null_for_zero_divisor(spark):
    assert evaluate(spark, safe_divide("a", "b", on_zero="null"), [(1, 0), (1, 2)]) == [
        None,
        0.5,
    ]
    with pytest.raises(ValueError, match="on_zero"):
        safe_divide("a", "b", on_zero="zero")


def test_product_and_weighted_sum_propagate_nulls(spark):
    rows = [(2, 3), (2, None), (inf, 0)]
    assert evaluate(spark, product(["a", "b"]), rows) == [6, None, None]
    assert evaluate(spark, weighted_sum({"a": 2, "b": -1}), rows) == [1, None, inf]


def test_days_between_does_not_overflow(spark):
    assert evaluate(
        spark, days_between("a", "b"), [(-(2**31), 2**31 - 1)], "a int, b int"
    ) == [2**32 - 1]


def test_clip_preserves_null_and_flag_maps_null_to_zero(spark):
    rows = [(-3, 7), (3, 7), (None, 7)]
    assert evaluate(spark, clip_at_zero("a"), rows) == [0, 3, None]
    assert evaluate(spark, flag("a > 0"), rows) == [0, 1, 0]
    assert evaluate(spark, flag("a > 0", "b"), rows) == [0, 7, 0]


def test_comparisons_are_null_safe(spark):
    rows = [("XNA",), ("xna",), ("XNA ",), (None,)]
    assert evaluate(spark, null_safe_equals("a", "XNA"), rows, "a string") == [
        True,
        False,
        False,
        False,
    ]
    assert evaluate(spark, null_safe_not_equals("a", "XNA"), rows, "a string") == [
        False,
        True,
        True,
        True,
    ]
    assert evaluate(spark, sentinel_to_null("a", "XNA"), rows, "a string") == [
        None,
        "xna",
        "XNA ",
        None,
    ]


def test_bucketize_upper_bounds_are_exclusive(spark):
    values = [(-5,), (26.99,), (27,), (40,), (None,)]
    assert evaluate(spark, bucketize("a", [27, 40]), values, "a double") == [
        1,
        1,
        2,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="ascending"):
        bucketize("a", [40, 27])


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [
        (row_sum, [7, 5, 9, 0]),
        (row_min, [1, 5, 3, None]),
        (row_max, [4, 5, 6, None]),
        (row_mean, [7 / 3, 5, 4.5, None]),
        (row_median, [2, 5, 4.5, None]),
        (row_variance, [14 / 9, 0, 2.25, None]),
    ],
)
def test_row_statistics_skip_nulls(spark, statistic, expected):
    rows = [(4, 1, 2), (None, 5, None), (6, None, 3), (None, None, None)]
    assert evaluate(
        spark, statistic(ABC), rows, "a double, b double, c double"
    ) == pytest.approx(expected)


def test_row_kurtosis(spark):
    columns = [f"c{index}" for index in range(20)]
    rows = [[0] * 20, [1] + [0] * 19, [1, 1] + [0] * 18, [1, 0, 0] + [None] * 17]
    schema = ", ".join(f"{name} int" for name in columns)
    assert evaluate(spark, row_kurtosis(columns), rows, schema) == pytest.approx(
        [0, 20, 190 / 27, None]
    )


@pytest.mark.parametrize("length", [1, 2, 3, 8, 9, 1000])
def test_array_cumulative_sum(spark, length):
    values = [(-1) ** index * 1e-5 * (index + 1) for index in range(length)]
    (totals,) = (
        spark.range(1).selectExpr(cumulative_sum(array_literal(values), length)).first()
    )
    assert totals == pytest.approx(list(accumulate(values)), abs=1e-15)


def test_packed_pairs_preserve_sort_order(spark):
    pairs = [(first, second) for first in INT_BOUNDARIES for second in INT_BOUNDARIES]
    packed = evaluate(spark, pack_int_pair("a", "b"), pairs, "a int, b int")
    assert packed == sorted(set(packed))
    assert evaluate(
        spark, unpack_second_int(pack_int_pair("a", "b")), pairs, "a int, b int"
    ) == [b for _, b in pairs]

    rank_id_pairs = [
        (rank, key)
        for rank in (BELOW_INT_MIN, -1, 0, ABOVE_INT_MAX)
        for key in (-(2**63), 0, 2**63 - 1)
    ]
    packed = evaluate(
        spark, pack_rank_and_id("a", "b"), rank_id_pairs, "a bigint, b bigint"
    )
    assert packed == sorted(set(packed))


@given(st.text() | st.sampled_from(["it's", "\\", "${spark.app.name}", "`", "%s"]))
def test_string_literals_round_trip(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_quote_escapes_special_characters(spark):
    name = "12_a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_colliding_names_are_made_unique():
    assert sanitize_name("Café / 2") == "caf____2"
    assert make_unique_names(["a b", "A_b", "a_b_2", "id"], taken=["ID"]) == [
        "a_b",
        "a_b_3",
        "a_b_2",
        "id_2",
    ]


def test_double_to_sortable_long_strictly_orders_adjacent_doubles(spark):
    powers = 2.0 ** np.arange(-1074, 1024)
    magnitudes = np.unique(
        [
            *powers,
            *np.nextafter(powers, 0),
            *np.nextafter(powers, inf),
            *(1.4 * powers),
            inf,
        ]
    ).tolist()
    values = [None, *(-magnitude for magnitude in magnitudes[:0:-1]), *magnitudes]
    rows = (
        create_local_dataframe(spark, [(value,) for value in values], "x double")
        .selectExpr(double_to_sortable_long("x"))
        .collect()
    )
    assert rows == sorted(set(rows))
