"""Tests that approximate jobs match exact results within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from creditloom.jobs.application import approx_peer_group_medians
from creditloom.jobs.definitions import load_query, expand_query
from creditloom.jobs.reports import approx_external_score_auc, approx_loan_counts
from creditloom.jobs.statistics import approx_payment_quartiles
from creditloom.plans.application import PEER_KEYS
from tests.support import collect_sorted_rows, run_sql, get_sample_data_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data):
    return odd_data if request.param == "odd" else get_sample_data_dir("sf0.1")


def assert_near_quantile(estimate, values, probability):
    non_null_values = np.array([value for value in values if value is not None])
    if not len(non_null_values):
        assert estimate is None
        return
    assert np.isclose(non_null_values, estimate, rtol=0, atol=1e-9).any()
    assert np.mean(non_null_values < estimate - 1e-9) <= probability + 0.01
    assert np.mean(non_null_values > estimate + 1e-9) <= 1.01 - probability


def test_payment_quartiles(spark, data_dir):
    amounts_query = (
        "SELECT sk_id_curr, list(amt_payment) FROM installments_payments GROUP BY 1"
    )
    amounts_by_applicant = dict(collect_sorted_rows(run_sql(amounts_query, data_dir)))
    for row in approx_payment_quartiles(spark, data_dir).collect():
        values = amounts_by_applicant.pop(row.sk_id_curr)
        assert row.amounts == sum(value is not None for value in values)
        assert row.iqr == (row.q3 - row.q1 if row.amounts else None)
        for estimate, probability in [(row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)]:
            assert_near_quantile(estimate, values, probability)
    assert not amounts_by_applicant


def test_peer_medians(spark, data_dir):
    scores_query = expand_query(
        "SELECT *, list_avg([ext_source_1, ext_source_2, ext_source_3]) AS score FROM $applicants"
    )
    groups = defaultdict(list)
    for applicant in run_sql(scores_query, data_dir).to_pylist():
        groups[tuple(applicant[key] for key in PEER_KEYS)].append(applicant)
    for row in approx_peer_group_medians(spark, data_dir).collect():
        peers = groups.pop(tuple(row[key] for key in PEER_KEYS))
        assert None not in (row[key] for key in PEER_KEYS)
        assert row.applicants == len(peers)
        assert_near_quantile(
            row.ext_sources_median, [peer["score"] for peer in peers], 0.5
        )
        assert_near_quantile(
            row.income_median, [peer["amt_income_total"] for peer in peers], 0.5
        )
    assert all(None in key for key in groups)


def test_monthly_counts(spark, data_dir):
    exact_query = """
        SELECT months_balance, count(*), count(DISTINCT sk_id_prev), count(DISTINCT sk_id_curr),
            count(DISTINCT sk_id_curr) FILTER (sk_dpd > 0)
        FROM (FROM pos_cash_balance UNION ALL BY NAME FROM credit_card_balance) GROUP BY 1
    """
    estimates = collect_sorted_rows(approx_loan_counts(spark, data_dir))
    for actual, expected in zip(
        estimates, collect_sorted_rows(run_sql(exact_query, data_dir)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
        assert [count == 0 for count in actual] == [count == 0 for count in expected]


def test_auc_bounds(spark, data_dir):
    exact_rows = run_sql(load_query("external_score_auc"), data_dir).to_pylist()
    expected_by_score = {
        row["score_name"]: row for row in exact_rows if row["segment"] == "all"
    }
    for row in approx_external_score_auc(spark, data_dir).collect():
        expected = expected_by_score.pop(row.score_name)
        assert (row.defaults, row.non_defaults) == (
            expected["defaults"],
            expected["non_defaults"],
        )
        assert row.auc_low - 1e-9 <= expected["auc"] <= row.auc_high + 1e-9
        assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.004
    assert not expected_by_score
