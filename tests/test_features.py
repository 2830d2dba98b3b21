"""Tests for credit features with error-prone semantics, using hand-computed expected values."""

from math import inf

import pytest

from creditloom.plans import application, bureau, cards, installments, pos, previous
from tests.support import assert_rows_equal, assert_values, make_input_df

LOAN = {"sk_id_curr": 1, "sk_id_prev": 10}


def payments(spark, *rows):
    return make_input_df(
        spark,
        "installments_payments",
        [{**LOAN, "num_instalment_number": 1, **row} for row in rows],
    )


def make_previous_application_df(spark, **overrides):
    return make_input_df(
        spark,
        "previous_application",
        [{**LOAN, "name_contract_status": "Approved", **overrides}],
    )


def test_cleaning_keeps_null_gender_and_drops_null_income(spark):
    cases = [
        (None, 0.0),
        ("xna", 19_999_999.0),
        ("XNA", 1.0),
        ("F", None),
        ("F", 20_000_000.0),
    ]
    rows = [
        {
            "sk_id_curr": applicant_id,
            "code_gender": gender,
            "amt_income_total": income,
            "days_employed": 365243 * applicant_id,
        }
        for applicant_id, (gender, income) in enumerate(cases)
    ]
    cleaned_df = application.applicants(make_input_df(spark, "application_test", rows))
    assert_rows_equal(
        cleaned_df.select("sk_id_curr", "days_employed"), [(0, 0), (1, None)]
    )


def test_age_is_not_rounded_before_binning(spark):
    expected_bins = {-9854: 1, -9855: 2, -36134: 5, -36135: 0, None: 0}
    applications_df = make_input_df(
        spark, "application_test", [{"days_birth": days} for days in expected_bins]
    )
    assert_rows_equal(
        application.with_row_level_features(applications_df).select(
            "days_birth", "age_range"
        ),
        expected_bins.items(),
    )


def test_bureau_segment_sum_is_null_when_empty_and_zero_when_all_null(spark):
    loans_df = make_input_df(
        spark,
        "bureau",
        [{"sk_id_bureau": 1, "sk_id_curr": 1, "credit_active": "Closed"}],
    )
    summary_df = bureau.aggregate_per_applicant(
        bureau.build_loan_metrics(loans_df, make_input_df(spark, "bureau_balance", [])),
        bureau.STATUS_SEGMENTS,
    )
    assert_values(
        summary_df,
        bureau_active_amt_credit_sum_sum=None,
        bureau_closed_amt_credit_sum_sum=0,
    )


@pytest.mark.parametrize(
    ("days_and_amounts", "expected"),
    [
        ([(-5, 20), (-5, 10)], 10),
        ([(-9, 10), (-1, None)], 10),
        ([(None, 0), (-1, 10)], 0),
        ([(-1, None)], None),
    ],
)
def test_last_overdue_uses_latest_non_null_amount(spark, days_and_amounts, expected):
    rows = [
        {
            "sk_id_bureau": loan_id,
            "sk_id_curr": 1,
            "days_credit": day,
            "amt_credit_max_overdue": amount,
        }
        for loan_id, (day, amount) in enumerate(days_and_amounts)
    ]
    summary_df = bureau.aggregate_per_applicant(
        make_input_df(spark, "bureau", rows), [], bureau.LAST_OVERDUE
    )
    assert_values(summary_df, amt_credit_max_overdue=expected)


@pytest.mark.parametrize(("cleaned", "expected"), [(False, 365243), (True, None)])
def test_approved_loans_keep_missing_date_sentinel_unless_cleaned(
    spark, cleaned, expected
):
    loans_df = previous.loans(
        make_previous_application_df(spark, days_termination=365243),
        clean_approved_days=cleaned,
    )
    summary_df = previous.per_applicant(
        loans_df, previous.OVERALL_SEGMENTS + previous.APPROVED
    )
    assert_values(
        summary_df,
        approved_days_termination_mean=expected,
        prev_days_termination_max=None,
    )


def test_instalment_amount_is_counted_once_per_partial_payment(spark):
    partial_payments_df = payments(
        spark,
        {"amt_instalment": 100, "amt_payment": 60},
        {"amt_instalment": 100, "amt_payment": 40},
    )
    repayments_df = previous.with_repayments(
        make_previous_application_df(spark, amt_credit=400), partial_payments_df
    )
    assert_values(
        repayments_df,
        instalment_payment_diff=100,
        remaining_debt=300,
        repayment_ratio=0.25,
    )


def test_late_loan_features_are_opt_in(spark):
    late_payment_df = payments(spark, {"days_instalment": -2, "days_entry_payment": -1})
    input_dfs = make_previous_application_df(spark, days_decision=-7), late_payment_df
    assert len(previous.features(*input_dfs).columns) == 1 + 177
    assert_values(
        previous.features(*input_dfs, include_late=True), prev_late_days_decision_min=-7
    )


@pytest.mark.parametrize(
    ("late_from", "flags"), [("dbd", (1, 0, 0)), ("dpd", (0, 1, 0))]
)
def test_late_flag_marks_early_payments_for_dbd_and_late_payments_for_dpd(
    spark, late_from, flags
):
    payments_df = payments(
        spark,
        *(
            {"days_instalment": -30, "days_entry_payment": day}
            for day in (-35, -20, None)
        ),
    )
    metrics_df = installments.with_lateness_metrics(payments_df, late_from).select(
        "dpd", "dbd", "late_payment"
    )
    assert_rows_equal(metrics_df, zip((0, 10, None), (5, 0, None), flags))


def test_null_payment_is_treated_as_zero_paid(spark):
    metrics_df = installments.with_payment_metrics(
        payments(spark, {"amt_instalment": 100})
    )
    assert_values(
        metrics_df, amt_payment_grouped=0, payment_difference=100, payment_ratio=inf
    )


def test_null_outside_window_does_not_affect_trend(spark):
    rows = [
        {"days_instalment": -offset, "days_entry_payment": offset}
        for offset in range(120)
    ] + [{"days_instalment": -999}]
    trends_df = installments.build_trend_features(payments(spark, *rows), [120, 121])
    assert_values(trends_df, **{"120_trend_dpd": 2, "121_trend_dpd": None})


def test_recent_late_features_use_three_highest_loan_ids(spark):
    dpd_by_loan = {1: [1] * 9, 2: [0, None], 3: [5], 4: [5, 5]}
    rows = [
        {**LOAN, "sk_id_prev": loan_id, "sk_dpd": dpd}
        for loan_id, monthly_dpd in dpd_by_loan.items()
        for dpd in monthly_dpd
    ]
    assert_values(
        pos.build_recent_late_features(make_input_df(spark, "pos_cash_balance", rows)),
        late_payment_sum=1,
    )


def test_early_payoff_detection_ignores_null_terms(spark):
    column_names = (
        "months_balance",
        "cnt_instalment",
        "cnt_instalment_future",
        "name_contract_status",
    )
    balance_rows = [
        (-4, None, None, "Active"),
        (-3, 12, 11, "Active"),
        (-2, 4, 1, "Active"),
        (-1, None, None, "Completed"),
    ]
    balances_df = make_input_df(
        spark,
        "pos_cash_balance",
        [{**LOAN, **dict(zip(column_names, row))} for row in balance_rows],
    )
    assert_rows_equal(
        pos.build_completion_features(balances_df), [(1, 0.25, 1, 1, 0.25)]
    )


def test_null_last_balance_is_not_forward_filled(spark):
    balance_rows = [
        {**LOAN, "months_balance": -30, "amt_balance": 70},
        {**LOAN, "months_balance": -13},
    ]
    summary_df = cards.features(
        make_input_df(spark, "credit_card_balance", balance_rows)
    )
    assert_values(
        summary_df,
        cc_last_amt_balance_max=None,
        ins_12m_amt_balance_max=None,
        ins_24m_amt_balance_max=70,
    )
