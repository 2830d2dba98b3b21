"""Tests for order-dependent operators."""

import random

import numpy as np
import pytest

from creditloom.operators.columns import summarize
from creditloom.operators.ordered import (
    ascending,
    descending,
    first_known,
    top_n_rows,
    last_known,
    get_latest_entity_rows,
    get_latest_rows,
    top_n_per_group,
    compute_trend_slopes,
)
from creditloom.operators.running import with_row_index
from creditloom.session import create_local_dataframe
from tests.support import assert_rows_equal, configured

SCHEMA = "key int, day int, x double"


def test_nulls_sort_last_in_both_directions(spark):
    df = create_local_dataframe(spark, [(None,), (2,), (1,)], "day int")
    assert [row.day for row in df.orderBy(*ascending("day")).collect()] == [1, 2, None]
    assert [row.day for row in df.orderBy(*descending("day")).collect()] == [2, 1, None]


@pytest.mark.parametrize("limit", [1, 2, 3, 5, 9])
def test_top_n_rows_truncates_ties_and_sorts_nulls_last(spark, limit):
    sorted_rows = [
        (1, 5, 0),
        (2, 1, 0),
        (2, 1, 0),
        (2, None, 0),
        (None, 1, 0),
        (None, 2, 0),
    ]
    df = create_local_dataframe(spark, sorted_rows[::-1], SCHEMA).repartition(3)
    assert_rows_equal(top_n_rows(df, ["key", "day"], limit), sorted_rows[:limit])


@pytest.mark.parametrize("k", [2, 1001])
def test_top_n_per_group_assigns_distinct_ranks_to_duplicates(spark, either_plan, k):
    days = [9, 9, 9, 8, 7, 6, None]
    df = create_local_dataframe(
        spark, [(1, day, 0) for day in days] + [(None, None, 0)], SCHEMA
    )
    expected = [(1, day, 0, rank) for rank, day in enumerate(days[:k], 1)] + [
        (None, None, 0, 1)
    ]
    assert_rows_equal(
        top_n_per_group(df, ["key"], descending("day"), k, "rank"), expected
    )


def test_row_index_is_contiguous_when_group_spans_partitions(spark, tiny_tasks):
    rng = random.Random(1)
    groups = {
        key: sorted(rng.randrange(9) for _ in range(size))
        for key, size in {1: 70, None: 30, 2: 3}.items()
    }
    df = create_local_dataframe(
        spark, [(key, day, 0) for key, days in groups.items() for day in days], SCHEMA
    ).repartition(5)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_row_index(df, ["key"], ascending("day"), "place")
        assert_rows_equal(
            indexed_df,
            [
                (key, day, 0, index)
                for key, days in groups.items()
                for index, day in enumerate(days)
            ],
        )


def test_get_latest_rows_preserves_null_values(spark):
    df = create_local_dataframe(
        spark, [(1, 1, 5), (1, 2, None), (1, None, 9), (2, 3, 1), (2, 3, 2)], SCHEMA
    )
    assert_rows_equal(get_latest_rows(df, ["key"], ["day"]), [(1, 2, None), (2, 3, 2)])


def test_first_and_last_known_values_skip_nulls(spark):
    df = create_local_dataframe(
        spark, [(1, 0, None), (1, 1, 5), (1, 2, 7), (1, 3, None), (2, 1, None)], SCHEMA
    )
    result_df = summarize(
        df,
        ["key"],
        {"first": first_known("x", ["day"]), "last": last_known("x", ["day"])},
    )
    assert_rows_equal(result_df, [(1, 5, 7), (2, None, None)])


def test_get_latest_entity_rows_returns_full_entity_history(spark):
    df = create_local_dataframe(
        spark,
        [(1, 10, -90), (1, 10, -1), (1, 9, -1), (1, 11, -5)],
        "key int, loan int, day int",
    )
    assert_rows_equal(
        get_latest_entity_rows(df, ["key"], "loan", ["day"]),
        [(1, 10, -90), (1, 10, -1)],
    )


def test_trend_edge_cases(spark):
    series = {1: [0, 2, 4], 2: [3], 3: [1, None, 3], 4: [5, 4, None], 5: [None]}
    df = create_local_dataframe(
        spark,
        [(key, day, x) for key, xs in series.items() for day, x in enumerate(xs)],
        SCHEMA,
    )
    slopes_df = compute_trend_slopes(
        df, ["key"], ascending("day"), {"two": ("x", 2), "three": ("x", 3)}
    )
    assert_rows_equal(
        slopes_df,
        [(1, 2, 2), (2, 0, 0), (3, None, None), (4, -1, None), (5, None, None)],
    )


def test_full_history_trend_matches_least_squares_slope(spark, either_plan):
    values = np.random.default_rng(2).normal(size=50).cumsum().tolist()
    df = create_local_dataframe(
        spark, [(1, day, x) for day, x in enumerate(values)], SCHEMA
    ).repartition(4)
    slope = np.polyfit(range(50), values, 1)[0]
    assert_rows_equal(
        compute_trend_slopes(df, ["key"], ascending("day"), {"all": ("x", None)}),
        [(1, slope)],
    )
