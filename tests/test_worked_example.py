"""Tests of features and reports against hand-calculated values for a small synthetic portfolio.

Applicant 1 appears in every history table, with rows on both sides of each cut-off day. Applicant 2 has rows
that match no segment. Applicant 3 is unlabelled and has no history. Applicant 4 is dropped during cleaning.
"""

from math import inf, sqrt

import pytest

from creditloom.cli import JOBS
from tests.support import assert_rows_equal, assert_values, write_inputs


def table(columns, *rows, **shared_values):
    return [dict(zip(columns.split(), row), **shared_values) for row in rows]


PEER_GROUP_ATTRIBUTES = {
    "organization_type": "Bank",
    "name_education_type": "Higher",
    "code_gender": "F",
    "days_birth": -10_000,
}
APPLICATION_COLUMNS = """sk_id_curr occupation_type amt_income_total amt_credit amt_annuity days_employed
    ext_source_1 ext_source_2"""
PORTFOLIO = {
    "application_train": table(
        f"{APPLICATION_COLUMNS} target",
        (1, "Cook", 1000, 400, 20, -500, 0.2, 0.4, 1),
        (2, "Cook", 3000, 600, 0, 365243, None, 0.7, 0),
        (4, "Cook", 20_000_000, 1, 1, -1, 0.9, 0.9, 1),
        **PEER_GROUP_ATTRIBUTES,
        amt_goods_price=200,
        own_car_age=5,
        days_id_publish=-2000,
        days_last_phone_change=0,
    ),
    "application_test": table(
        APPLICATION_COLUMNS,
        (3, None, 0, 0, 5, -100, None, None),
        **PEER_GROUP_ATTRIBUTES,
    ),
    "bureau": table(
        "sk_id_curr sk_id_bureau credit_type credit_active days_credit amt_credit_sum amt_credit_sum_debt",
        (1, 11, "Mortgage", "Active", -180, 100, 50),
        (1, 12, "Mortgage", "Closed", -181, 300, 0),
        (1, 13, "Car loan", "Active", -360, 200, None),
        (1, 14, "mortgage", "active", -361, 600, 30),
        (2, 21, None, "Closed", None, None, None),
        (9, 91, "Microloan", "Active", 5, 500, 100),
    ),
    "bureau_balance": table(
        "sk_id_bureau months_balance status",
        *[(11, -1, "0"), (11, -2, "3")],
        *[(12, -1, "C"), (12, -1, "C"), (12, -1, "c"), (12, -5, None)],
        *[(91, -1, "0"), (91, -2, "0"), (99, -3, "X")],
    ),
    "previous_application": table(
        """sk_id_curr sk_id_prev name_contract_status name_contract_type days_decision amt_application amt_credit
        amt_annuity cnt_payment days_last_due days_last_due_1st_version""",
        (1, 101, "Approved", "Cash loans", -360, 100, 100, 12, 10, 365243, 365243),
        (1, 102, "Refused", "Cash loans", -361, 300, 200, 50, 8, None, -40),
        (1, 103, "Refused", None, -720, 40, 0),
        (1, 104, "Approved", "Revolving loans", -721, 500, 500, 10, 0, 365243),
        (2, 201, "refused", "Consumer loans"),
    ),
    "installments_payments": table(
        "sk_id_curr sk_id_prev num_instalment_number days_instalment days_entry_payment amt_instalment amt_payment",
        (1, 101, 1, -1080, -1070, 20, 1),
        (1, 101, 2, -2500, -2505, 20, 20),
        (1, 104, 1, -1080, -1076, 10, 15),
        (1, 104, 2, None, -1000, 10, 9),
        (1, 105, 1, -1081, -1081, 30, 30),
        (1, 106, 1, -1800, None, 40, None),
        (1, 107, 1, -1801, -1801, 45, 45),
        (2, 201, 1, None, None, 10, None),
    ),
    "credit_card_balance": table(
        "sk_id_curr sk_id_prev months_balance amt_balance",
        (1, 104, -2, 900),
        (1, 104, -1, 70),
        (1, 104, -1, 71),
    ),
    "pos_cash_balance": table(
        "sk_id_curr sk_id_prev months_balance", (1, 101, -1), (1, 101, -1), (4, 401, -1)
    ),
}

# Expected values for a subset of output columns, keyed by job name and row ID.
EXPECTED = {
    "application_ratios": {
        1: dict(
            credit_to_annuity_ratio=20,
            credit_to_goods_ratio=2,
            annuity_to_income_ratio=0.02,
        )
        | dict(
            credit_to_income_ratio=0.4,
            income_to_employed_ratio=-2,
            income_to_birth_ratio=-0.1,
        )
        | dict(
            employed_to_birth_ratio=0.05,
            id_to_birth_ratio=0.2,
            car_to_birth_ratio=-0.0005,
        )
        | dict(car_to_employed_ratio=-0.01, phone_to_birth_ratio=None),
        2: dict(credit_to_annuity_ratio=inf, income_to_employed_ratio=None),
        3: dict(credit_to_income_ratio=None, annuity_to_income_ratio=inf),
    },
    "application_peer_stats": {
        1: dict(
            age_range=2,
            group_ext_sources_median=0.5,
            group_ext_sources_std=sqrt(0.08),
            group_income_mean=2000,
        )
        | dict(
            group_credit_to_annuity_mean=inf,
            group_credit_to_annuity_std=None,
            group_annuity_std=sqrt(200),
        ),
        3: dict(age_range=2, group_income_mean=None),
    },
    "bureau_balance_rollup": {
        12: dict(
            status_0=0,
            status_c=0.5,
            months_balance_min=-5,
            months_balance_mean=-2,
            months_balance_size=4,
        ),
        99: dict(status_x=1, months_balance_max=-3),
    },
    "bureau_loan_length_means": {
        11: dict(
            ll_amt_credit_sum=300,
            ll_debt_percentage=3.5,
            ll_status_0=0.75,
            ll_status_12345=0.25,
        ),
        12: dict(
            months_balance_size=4,
            ll_debt_percentage=inf,
            ll_amt_credit_max_overdue=None,
        ),
        13: dict(months_balance_size=None, ll_amt_credit_sum=None),
    },
    "bureau_by_loan_type": {
        1: dict(
            bureau_mortgage_amt_credit_sum_mean=200,
            bureau_mortgage_debt_percentage_mean=inf,
        )
        | dict(bureau_car_days_credit_max=-360, bureau_car_debt_credit_diff_mean=None)
        | dict(bureau_microloan_amt_credit_sum_max=None),
        9: dict(bureau_microloan_debt_credit_diff_mean=400),
    },
    "bureau_recent": {
        1: dict(
            bureau_last6m_amt_credit_sum_sum=100, bureau_last12m_amt_credit_sum_sum=600
        )
        | dict(
            bureau_last6m_status_12345_mean=0.5, bureau_last12m_status_12345_mean=0.25
        ),
        2: dict(bureau_last12m_amt_credit_sum_sum=None),
        9: dict(bureau_last6m_amt_credit_sum_debt_sum=100),
    },
    "previous_refused": {
        1: dict(
            refused_amt_application_mean=170, refused_application_credit_diff_var=1800
        )
        | dict(
            refused_application_credit_ratio_min=1.5,
            refused_application_credit_ratio_mean=inf,
        )
        | dict(refused_name_contract_type_cash_loans_mean=0.5),
        2: dict(refused_name_contract_type_consumer_loans_mean=None),
    },
    "previous_by_loan_type": {
        1: dict(
            prev_cash_simple_interests_min=0.02, prev_cash_simple_interests_max=0.125
        )
        | dict(
            prev_cash_days_last_due_1st_version_max=-40,
            prev_consumer_amt_credit_sum=None,
        ),
        2: dict(prev_consumer_amt_credit_sum=0, prev_consumer_amt_annuity_max=None),
    },
    "previous_recent": {
        1: dict(
            prev_last12m_amt_credit_sum=100,
            prev_last24m_amt_credit_sum=300,
            prev_last24m_days_decision_min=-720,
        )
        | dict(
            prev_last24m_name_contract_type_cash_loans_mean=2 / 3,
            prev_last12m_days_last_due_1st_version_max=None,
        ),
        2: dict(prev_last24m_amt_credit_sum=None),
    },
    "installment_recent_loans": {
        1: dict(
            ins_36m_sk_id_prev_size=4,
            ins_36m_amt_payment_sum=45,
            ins_36m_dpd_var=76 / 3,
        )
        | dict(
            ins_36m_late_payment_mean=0.25,
            ins_60m_sk_id_prev_size=6,
            ins_60m_amt_instalment_sum=130,
        ),
        2: dict(ins_60m_sk_id_prev_size=None, ins_60m_amt_payment_sum=None),
    },
    "installment_last_loan": {
        1: dict(
            last_loan_dpd_sum=4,
            last_loan_dpd_std=None,
            last_loan_paid_over_count=2,
            last_loan_paid_over_mean=0.5,
        )
        | dict(
            last_loan_paid_over_amount_min=-1, last_loan_paid_over_amount_std=sqrt(18)
        ),
        2: dict(
            last_loan_dpd_sum=0, last_loan_dpd_max=None, last_loan_late_payment_count=1
        ),
    },
    "installment_true_lateness": {
        1: dict(
            payments=7,
            late_payment_sum=2,
            significant_late_payment_sum=1,
            late_payment_ratio_mean=1.55 / 7,
        ),
        2: dict(payments=1, late_payment_mean=0, late_payment_ratio_mean=0),
    },
    "cross_table_ratios": {
        1: dict(
            bureau_income_credit_ratio=0.3, bureau_active_credit_to_income_ratio=0.3
        )
        | dict(
            current_to_approved_credit_min_ratio=0.25,
            current_to_approved_annuity_mean_ratio=0.55,
        )
        | dict(cta_credit_to_annuity_max_ratio=2.5, payment_mean_to_annuity_ratio=1)
        | dict(days_decision_mean_to_birth=0.05405, days_credit_mean_to_employed=0.541),
        2: dict(
            bureau_active_credit_to_income_ratio=None, payment_max_to_annuity_ratio=None
        ),
    },
    "applicant_total_exposure": {
        1: dict(
            bureau_debt=50,
            loan_debt=79,
            card_debt=71,
            total_debt=200,
            debt_to_income=0.2,
        ),
        3: dict(total_debt=0, debt_to_income=None),
    },
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("portfolio"), **PORTFOLIO)
    return lambda job: spark.createDataFrame(JOBS[job](spark, data_dir).toArrow())


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_calculated_values(run, job):
    result_df = run(job)
    for row_id, expected_values in EXPECTED[job].items():
        assert_values(result_df.where(result_df[0] == row_id), **expected_values)


def test_history_coverage_counts_each_applicant_once_after_cleaning(run):
    full_history = [True] * 5
    partial_history = [True, True, False, True, False]
    no_history = [False] * 5
    assert_rows_equal(
        run("history_coverage"),
        [
            (*full_history, 1, 0, 1, 1),
            (*partial_history, 1, 0, 0, 0),
            (*no_history, 0, 1, 0, None),
        ],
    )


def test_default_rates_label_null_segments_as_missing(run):
    expected = [
        ("age_range", "2", 2, 1, 1, 0.5),
        ("occupation_type", "(missing)", 0, 1, 0, None),
        ("occupation_type", "Cook", 2, 0, 1, 0.5),
    ]
    assert_rows_equal(
        run("default_rate_by_segment").where(
            "column_name IN ('age_range', 'occupation_type')"
        ),
        expected,
    )


def test_integrity_report_detects_all_injected_violations(run):
    expected = [
        ("bureau", "unknown_applicant", 6, 1),
        ("bureau_balance", "repeated_row", 9, 1),
        ("bureau_balance", "restated_month", 9, 1),
        ("bureau_balance", "unknown_loan", 9, 1),
        ("credit_card_balance", "restated_month", 3, 1),
        ("installments_payments", "unknown_loan", 8, 3),
        ("pos_cash_balance", "repeated_row", 3, 1),
        ("pos_cash_balance", "unknown_loan", 3, 1),
    ]
    assert_rows_equal(run("input_integrity_report").where("violations > 0"), expected)
