"""Tests for predictor screening, correlated pairs and risk bands against Python reference implementations."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.model import redundancy, screening
from creditloom.model.metrics import summarize_risk_bands
from creditloom.model.redundancy import find_correlated_pairs
from creditloom.model.screening import screen_predictors
from creditloom.session import create_local_dataframe
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    assert_values,
    configured,
)


def divergence(sample_a, sample_b, bins):
    shares = [
        [max(Counter(sample)[key], 0.5) / len(sample) for key in bins]
        for sample in (sample_a, sample_b)
    ]
    return sum((p - q) * math.log(p / q) for p, q in zip(*shares))


def run_screening(spark, rows, categorical=(), bins=10):
    return screen_predictors(
        create_local_dataframe(spark, rows, "target int, x double"),
        ["x"],
        categorical,
        bins,
    )


@pytest.mark.parametrize(
    ("categorical", "bin_of"),
    [((), lambda x: x if x is None else x > 0), (("x",), lambda x: x)],
    ids=["number", "code"],
)
def test_screening_metrics_match_reference_from_bin_counts(spark, categorical, bin_of):
    values = [-math.inf, -3.0, 0.0, 1e-9, 7.0, math.inf, None] * 20
    targets = np.random.default_rng(1).choice([0, 0, 0, 1, None], len(values)).tolist()
    bins = {bin_of(x) for x in values}
    non_defaults, defaults, unlabelled = (
        [bin_of(x) for t, x in zip(targets, values) if t == label]
        for label in (0, 1, None)
    )
    assert_values(
        run_screening(spark, list(zip(targets, values)), categorical, bins=2),
        null_share=1 / 7,
        infinite_share=2 / 7,
        information_value=divergence(defaults, non_defaults, bins),
        stability_index=divergence(defaults + non_defaults, unlabelled, bins),
    )


@pytest.mark.parametrize(("common", "rare"), [(0, 1), (1, 0)])
def test_rare_flag_value_gets_separate_bin(spark, common, rare):
    rows = [(0, common)] * 90 + [(1, common)] * 5 + [(1, rare)] * 5
    assert run_screening(spark, rows).first().information_value > 1


def test_screening_distinguishes_signal_from_drift(spark):
    rng = np.random.default_rng(3)
    rows = [
        (
            None if is_unlabelled else int(is_default),
            int(rng.integers(4)),
            rng.normal(is_default),
            rng.normal(is_unlabelled),
            7,
        )
        for is_default, is_unlabelled in rng.random((6000, 2)) < 0.25
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "target int, noise int, signal double, drifted double, constant int",
    )
    report = {
        row.feature: row
        for row in screen_predictors(df, df.columns[1:], ["noise"]).collect()
    }
    assert [name for name, row in report.items() if row.information_value > 0.03] == [
        "signal"
    ]
    assert [name for name, row in report.items() if row.stability_index > 0.03] == [
        "drifted"
    ]
    assert report["constant"][1:] == (0, 0, 0, 0)


def test_screening_metric_is_null_when_comparison_group_is_empty(spark):
    assert_rows_equal(
        run_screening(spark, [(0, 1), (0, None)]), [("x", 0.5, 0, None, None)]
    )
    assert_rows_equal(run_screening(spark, []), [("x", None, None, None, None)])


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0, 1, None]), st.none() | st.integers(0, 16)),
        max_size=40,
    )
)
def test_risk_bands_match_python_reference(spark, either_plan, rows):
    valid_rows = [row for row in rows if None not in row]
    band_by_score = {
        score: 1 + sum(other > score for _, other in valid_rows) * 4 // len(valid_rows)
        for _, score in valid_rows
    }
    totals = Counter(target for target, _ in valid_rows)
    expected = []
    for band in set(band_by_score.values()):
        targets, scores = zip(
            *(row for row in valid_rows if band_by_score[row[1]] == band)
        )
        cumulative_counts = Counter(
            target for target, score in valid_rows if band_by_score[score] <= band
        )
        shares = [
            cumulative_counts[target] / totals[target] if totals[target] else None
            for target in (1, 0)
        ]
        expected.append(
            (
                band,
                len(targets),
                sum(targets),
                min(scores),
                np.mean(scores),
                np.mean(targets),
                *shares,
            )
        )
    assert_rows_equal(
        summarize_risk_bands(
            create_local_dataframe(spark, rows, "target int, score double"),
            "score",
            bands=4,
        ),
        expected,
    )


def test_correlated_pairs_exclude_missing_values_pairwise(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=200)
    early_mask = np.arange(200) < 40
    columns = {
        "base": base,
        "close": np.where(early_mask, np.inf, base + 0.3 * rng.normal(size=200)),
        "constant": np.full(200, 0.1),
        "early only": np.where(early_mask, base, np.nan),
        "far from zero": 1e8 + base,
        "flat where early": np.where(early_mask, 1e12 + base, base),
        "loose": base + 0.5 * rng.normal(size=200),
        "opposite": -3 * base,
        "too few": np.where(np.arange(200) < 29, base, np.nan),
        "zero": 0 * base,
    }
    expected = []
    for a, b in combinations(columns, 2):
        pair = np.array([columns[a], columns[b]])[
            :, np.isfinite(columns[a] + columns[b])
        ]
        if (
            pair.shape[1] >= 30
            and (
                np.ptp(pair, axis=1) > 1e-9 * np.maximum(1, np.abs(pair).max(axis=1))
            ).all()
        ):
            expected.append((a, b, pair.shape[1], np.corrcoef(pair)[0, 1]))
    rows = [
        [None if np.isnan(value) else value for value in row]
        for row in zip(*columns.values())
    ]
    df = create_local_dataframe(
        spark, rows, ", ".join(f"`{name}` double" for name in columns)
    ).repartition(3)
    labels = {name: name for name in columns}
    assert_rows_equal(
        find_correlated_pairs(df, labels),
        [pair for pair in expected if abs(pair[3]) >= 0.95],
    )
    assert_rows_equal(find_correlated_pairs(df.limit(0), labels), [])


def test_count_by_bucket_pre_aggregates_within_partition():
    columns = {
        "_values": [[1.0, 7.0], [1.001, None], [None, 7.0], [-math.inf, 7.001]] * 50
    }
    group_masks = {
        "defaults": [1, 0, 0, 0],
        "others": [0, 1, 1, 0],
        "unlabelled": [0, 0, 0, 1],
    }
    batch = pa.record_batch(
        columns
        | {name: np.array(mask * 50, bool) for name, mask in group_masks.items()}
    )
    numeric_counts = [
        (0, 1, 100, 50, 50, 0),
        (0, None, 50, 0, 50, 0),
        (0, -math.inf, 50, 0, 0, 50),
    ]
    categorical_counts = [
        (1, 7, 100, 50, 50, 0),
        (1, None, 50, 0, 50, 0),
        (1, 7.001, 50, 0, 0, 50),
    ]
    assert_rows_equal(
        pa.Table.from_batches(screening._count_by_bucket([batch], 2, 1)),
        numeric_counts + categorical_counts,
    )


def test_screening_is_independent_of_batch_size_and_distinguishes_nan_from_null(spark):
    rows = list(
        zip(
            [0, 1, None, 0, 2] * 14,
            [math.nan, None, 0.0, -0.0, 5e-324, -2.5, 1e300] * 10,
        )
    )
    baseline = run_screening(spark, rows).toArrow()
    assert baseline["null_share"].to_pylist() == [pytest.approx(1 / 7)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_tables_equal(run_screening(spark, rows), baseline)


def test_pairs_are_grouped_by_missing_pattern_and_use_only_complete_rows():
    matrix = np.array([[1, np.nan, 3], [4, np.inf, 6], [7, 8, 9], [np.nan, 1, np.nan]])
    pair_groups = redundancy._iter_pairwise_complete_rows(
        matrix, np.array([0, 1, 0, 2]), np.array([2, 2, 3, 3])
    )
    assert [(pairs, row_indices.tolist()) for pairs, row_indices in pair_groups] == [
        ([0, 1], [0, 2]),
        ([3], [1]),
    ]
