"""Tests for AUC metrics against a brute-force pairwise reference."""

from math import inf

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from creditloom.model.cross_validation import build_auc_report
from creditloom.model.metrics import approx_auc, roc_auc
from creditloom.session import create_local_dataframe
from tests.support import assert_rows_equal, assert_values, pairwise_auc

SCHEMA = "target int, score double"
SCORES = st.sampled_from([None, -inf, -0.0, 0.0, 0.5, inf]) | st.floats(-1, 1)


@given(st.lists(st.tuples(st.integers(0, 1), SCORES), min_size=1, max_size=60))
@example([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)])
@example([(0, 0.0), (1, -0.0)])
def test_exact_auc_matches_pairwise_auc(spark, either_plan, rows):
    counts = [
        sum(label == class_label and score is not None for label, score in rows)
        for class_label in (1, 0)
    ]
    assert_rows_equal(
        roc_auc(create_local_dataframe(spark, rows, SCHEMA), [], "score"),
        [(*counts, pairwise_auc(rows))],
    )


def test_pooled_auc_differs_from_mean_fold_auc(spark):
    rows = [(0, 1, 0.1), (1, 1, 0.2), (0, 2, 0.8), (1, 2, 0.9), (None, None, 0.5)]
    report_df = build_auc_report(
        create_local_dataframe(spark, rows, "target int, fold int, prediction double"),
        folds=3,
    )
    assert_rows_equal(
        report_df, [(0, 4, 2, 0.75), (1, 2, 1, 1), (2, 2, 1, 1), (3, 0, 0, None)]
    )


@pytest.mark.parametrize(
    "score",
    [
        "score",
        "1",
        "round(score)",
        "if(score < 0.5, 0.25, score)",
        "0.5 + score * 1e-13",
        "exp(200 * score)",
    ],
)
def test_approx_auc_tightly_bounds_exact_auc_across_score_distributions(spark, score):
    rng = np.random.default_rng(4)
    labels = rng.random(30_000) < 0.1
    df = create_local_dataframe(
        spark, list(zip(map(int, labels), rng.normal(labels, 1).tolist())), SCHEMA
    )
    bounds = approx_auc(df, {"risk": score}).first()
    exact = roc_auc(df, [], score).first()
    assert bounds.auc_low - 1e-9 <= exact.auc <= bounds.auc_high + 1e-9
    assert bounds.auc_high - bounds.auc_low <= 0.004


@pytest.mark.parametrize("rows", [[], [(1, 0.5), (0, None)], [(0, 0.5)]])
def test_approx_auc_is_null_when_a_class_is_missing(spark, rows):
    bounds_df = approx_auc(
        create_local_dataframe(spark, rows, SCHEMA), {"risk": "score"}
    )
    assert_values(bounds_df, auc=None, auc_low=None, auc_high=None)
