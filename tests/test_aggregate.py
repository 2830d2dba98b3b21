"""Tests for grouped aggregations against hand-computed values and a pure Python reference."""

import statistics
from collections import defaultdict
from math import inf

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.operators.aggregate import (
    Segment,
    aggregate,
    aggregate_and_join,
    build_trailing_segments,
)
from creditloom.operators.distinct import count_distinct
from creditloom.operators.group_statistics import (
    with_group_statistics,
    with_small_group_statistics,
)
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.rollup import (
    finalize_partials,
    compute_partials,
    two_level_rollup,
)
from creditloom.session import create_local_dataframe
from tests.support import assert_rows_equal, assert_tables_equal, assert_values

SCHEMA = "key int, part int, x double"
VALUES = st.none() | st.integers(-40, 40).map(lambda n: n / 4)
ROWS = st.lists(
    st.tuples(st.sampled_from([1, 1, 2, None]), st.integers(0, 3), VALUES),
    min_size=1,
    max_size=40,
)

# Each function takes a group's non-null values and its total row count.
REFERENCE_AGGREGATES = {
    "min": lambda values, row_count: min(values, default=None),
    "max": lambda values, row_count: max(values, default=None),
    "sum": lambda values, row_count: sum(values),
    "mean": lambda values, row_count: statistics.fmean(values) if values else None,
    "var": lambda values, row_count: (
        statistics.variance(values) if len(values) > 1 else None
    ),
    "std": lambda values, row_count: (
        statistics.stdev(values) if len(values) > 1 else None
    ),
    "count": lambda values, row_count: len(values),
    "size": lambda values, row_count: row_count,
    "nunique": lambda values, row_count: len(set(values)),
    "median": lambda values, row_count: statistics.median(values) if values else None,
    "iqr": lambda values, row_count: (
        np.quantile(values, 0.75) - np.quantile(values, 0.25)
        if len(values) == row_count
        else None
    ),
}


def compute_expected_aggregates(values):
    non_null_values = [value for value in values if value is not None]
    return [
        agg_fn(non_null_values, len(values)) if values else None
        for agg_fn in REFERENCE_AGGREGATES.values()
    ]


def aggregate_single_group(spark, values, stat_names):
    df = create_local_dataframe(spark, [(1, 0, value) for value in values], SCHEMA)
    return aggregate(df, ["key"], [Segment("", {"x": stat_names})])


@given(ROWS)
def test_segment_aggregates_match_python_reference(spark, either_plan, rows):
    groups = defaultdict(list)
    for key, part, value in rows:
        groups[key].append((part, value))
    expected = [
        (
            key,
            *compute_expected_aggregates([x for _, x in group_rows]),
            *compute_expected_aggregates([x for part, x in group_rows if part == 0]),
        )
        for key, group_rows in groups.items()
    ]
    segments = [
        Segment("all_", {"x": list(REFERENCE_AGGREGATES)}),
        Segment("first_", {"x": list(REFERENCE_AGGREGATES)}, "part = 0"),
    ]
    assert_rows_equal(
        aggregate(create_local_dataframe(spark, rows, SCHEMA), ["key"], segments),
        expected,
    )


@given(ROWS)
def test_merged_partials_match_direct_aggregation(spark, rows):
    aggregations = {
        "x": ["min", "max", "sum", "mean", "var", "std", "count", "size"],
        "part": ["nunique"],
    }
    segments = [
        Segment("all_", aggregations),
        Segment("late_", aggregations, "part > 1"),
    ]
    df = create_local_dataframe(spark, rows, SCHEMA)
    partials = compute_partials(df, ["key", "part"], segments)
    assert_tables_equal(
        finalize_partials(partials, ["key"], segments), aggregate(df, ["key"], segments)
    )


@pytest.mark.parametrize(
    ("data_type", "bits"), [("tinyint", 8), ("int", 32), ("bigint", 64)]
)
def test_distinct_integers_are_counted_across_word_boundaries(spark, data_type, bits):
    values = [-(2 ** (bits - 1)), *range(-70, 70), 2 ** (bits - 1) - 1]
    rows = [(1, value) for value in values * 2] + [
        (1, None),
        (2, None),
        (None, 63),
        (None, -1),
    ]
    counts_df = count_distinct(
        create_local_dataframe(spark, rows, f"key int, x {data_type}"),
        ["key"],
        {"found": "x"},
    )
    assert_rows_equal(counts_df, [(1, len(values)), (2, 0), (None, 2)])


def test_merged_variance_is_numerically_stable_for_large_values(spark):
    values = [1e7 + offset / 4 for offset in (1, 2, 3, 5, 8, 13, 21)]
    df = create_local_dataframe(
        spark, [(1, index // 3, value) for index, value in enumerate(values)], SCHEMA
    )
    segments = [Segment("", {"x": ["var"]})]
    merged_df = finalize_partials(
        compute_partials(df, ["key", "part"], segments), ["key"], segments
    )
    assert merged_df.first().x_var == pytest.approx(
        statistics.variance(values), rel=1e-7
    )


def test_infinities_propagate_without_producing_nan(spark):
    stat_names = ["sum", "mean", "max", "var"]
    assert_rows_equal(
        aggregate_single_group(spark, [inf, 1.0], stat_names),
        [(1, inf, inf, inf, None)],
    )
    assert_rows_equal(
        aggregate_single_group(spark, [inf, -inf], stat_names),
        [(1, None, None, inf, None)],
    )


def test_skewness_kurtosis_and_iqr(spark):
    stat_names = ["skew", "kurt", "sample_skew", "iqr"]
    skew = 22.5 / 9.5**1.5
    assert_rows_equal(
        aggregate_single_group(spark, [1, 2, 4, 9], stat_names),
        [(1, skew, -1, skew * 12**0.5 / 2, 3.5)],
    )
    assert_rows_equal(
        aggregate_single_group(spark, [1, 2, 4, 9, None], stat_names),
        [(1, None, None, skew * 12**0.5 / 2, None)],
    )
    assert_rows_equal(
        aggregate_single_group(spark, [0.1] * 3, stat_names), [(1, None, None, 0, 0)]
    )
    assert_values(aggregate_single_group(spark, [1, 2], stat_names), x_sample_skew=None)


def test_aggregates_globally_without_grouping_keys(spark):
    df = create_local_dataframe(spark, [(1, 0, 1), (2, 0, 1), (3, 0, 7)], SCHEMA)
    assert_rows_equal(
        aggregate(df, [], [Segment("", {"x": ["sum", "nunique", "median"]})]),
        [(9, 2, 1)],
    )


def test_trailing_segments_include_start_day_and_future_days(spark):
    df = create_local_dataframe(
        spark, [(1, day, 1) for day in (-181, -180, 9, None)], SCHEMA
    )
    summary_df = aggregate(
        df,
        ["key"],
        build_trailing_segments("last{months}_", {"x": ["sum"]}, "part", [6, 12]),
    )
    assert_values(summary_df, last6_x_sum=2, last12_x_sum=3)


def test_unmatched_parent_gets_null_aggregates_including_counts(spark):
    parent_df = create_local_dataframe(spark, [(1,), (2,), (None,)], "key int")
    child_df = create_local_dataframe(
        spark, [(1, 0, None), (3, 0, 5), (None, 0, 5)], SCHEMA
    )
    joined_df = aggregate_and_join(
        parent_df, child_df, ["key"], "child_", {"x": ["sum", "size"]}
    )
    assert joined_df.columns == ["key", "child_x_sum", "child_x_size"]
    assert_rows_equal(joined_df, [(1, 0, 1), (2, None, None), (None, None, None)])


@pytest.mark.parametrize(
    ("wanted", "complaint"),
    [
        ({"y": ["sum"]}, "unknown columns: y"),
        ({"x": ["mode"]}, "unknown statistics: mode"),
        ({"x": ["sum"] * 2}, "repeated"),
    ],
)
def test_rejects_invalid_aggregation_spec(spark, wanted, complaint):
    with pytest.raises(ValueError, match=complaint):
        aggregate(
            create_local_dataframe(spark, [], SCHEMA), ["key"], [Segment("", wanted)]
        )


def test_mean_of_means_is_unweighted(spark):
    df = create_local_dataframe(
        spark, [(1, 1, 0), (1, 1, 0), (1, 1, 0), (1, 2, 8)], SCHEMA
    )
    rollup_df = two_level_rollup(
        df, ["key"], ["part"], {"x": ["mean"]}, Segment("", {"x_mean": ["mean"]})
    )
    assert_values(rollup_df, x_mean_mean=4)


@pytest.mark.parametrize("attach", [with_group_statistics, with_small_group_statistics])
def test_null_keys_get_null_group_statistics(spark, attach):
    df = create_local_dataframe(
        spark, [(1, 0, 1), (1, 1, 3), (2, 0, None), (None, 0, 5), (None, 1, 5)], SCHEMA
    )
    enriched_df = attach(
        df,
        ["key"],
        {"total": ("x", "sum"), "centre": ("x", "mean"), "spread": ("x", "std")},
    )
    expected = (
        [(1, 4, 2, 2**0.5)] * 2 + [(2, 0, None, None)] + [(None, None, None, None)] * 2
    )
    assert_rows_equal(enriched_df.drop("part", "x"), expected)


def test_quantiles_interpolate_between_tied_and_infinite_values(spark, either_plan):
    df = create_local_dataframe(
        spark,
        [(1, 0, x) for x in (1, 1, 1, 2, 4, inf, inf, None)] + [(2, 0, None)],
        SCHEMA,
    )
    quantiles_df = exact_quantiles(
        df,
        ["key"],
        "x",
        {"least": 0, "low": 0.4, "middle": 0.6, "high": 0.75, "greatest": 1},
    )
    assert_rows_equal(quantiles_df, [(1, 1, 1.4, 3.2, inf, inf)])
