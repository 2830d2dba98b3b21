"""Column subsets returned by the jobs that build the widest tables. The written tables contain all features."""

BUREAU = """
    sk_id_curr bureau_amt_credit_max_overdue_max bureau_amt_credit_sum_mean bureau_amt_credit_sum_sum
    bureau_amt_credit_sum_debt_sum bureau_credit_active_active_mean bureau_credit_type_consumer_credit_mean
    bureau_days_credit_min bureau_days_credit_mean bureau_debt_credit_diff_mean bureau_ll_debt_credit_diff_mean
    bureau_ll_status_12345_mean bureau_months_balance_mean_var bureau_months_balance_size_sum
    bureau_sk_id_bureau_nunique bureau_status_0_mean bureau_status_12345_mean bureau_active_amt_credit_sum_sum
    bureau_active_amt_credit_sum_debt_sum bureau_active_credit_to_annuity_ratio_mean bureau_active_days_credit_max
    bureau_active_debt_percentage_mean bureau_active_months_balance_size_sum bureau_closed_amt_credit_sum_sum
    bureau_closed_days_credit_var bureau_closed_enddate_dif_mean bureau_closed_status_12345_mean
    bureau_consumer_amt_credit_sum_mean bureau_consumer_days_credit_max bureau_consumer_debt_percentage_mean
    bureau_credit_amt_credit_sum_mean bureau_credit_days_credit_max bureau_credit_debt_percentage_mean
    bureau_mortgage_amt_credit_sum_mean bureau_mortgage_days_credit_max bureau_mortgage_debt_percentage_mean
    bureau_car_amt_credit_sum_mean bureau_car_days_credit_max bureau_car_debt_percentage_mean
    bureau_microloan_amt_credit_sum_mean bureau_microloan_days_credit_max bureau_microloan_debt_percentage_mean
    bureau_last6m_amt_credit_sum_sum bureau_last6m_amt_credit_sum_debt_sum bureau_last6m_debt_percentage_mean
    bureau_last6m_status_12345_mean bureau_last12m_amt_credit_sum_sum bureau_last12m_amt_credit_sum_debt_sum
    bureau_last12m_debt_percentage_mean bureau_last12m_status_12345_mean amt_credit_max_overdue
    bureau_debt_over_credit bureau_active_debt_over_credit
""".split()

PREVIOUS = """
    sk_id_curr prev_amt_annuity_mean prev_application_credit_diff_mean prev_application_credit_ratio_var
    prev_credit_to_annuity_ratio_mean prev_days_decision_max prev_days_termination_max
    prev_down_payment_to_credit_mean prev_sk_id_prev_nunique prev_name_contract_status_approved_mean
    prev_name_contract_status_refused_mean prev_name_contract_type_consumer_loans_mean
    prev_name_contract_type_cash_loans_mean prev_name_contract_type_revolving_loans_mean prev_active_amt_credit_sum
    prev_active_amt_payment_sum prev_active_days_last_due_1st_version_max prev_active_instalment_payment_diff_mean
    prev_active_remaining_debt_sum prev_active_repayment_ratio_mean prev_active_sk_id_prev_nunique
    total_repayment_ratio approved_amt_annuity_mean approved_amt_credit_mean approved_credit_to_annuity_ratio_mean
    approved_days_decision_mean approved_days_last_due_max approved_days_last_due_diff_mean
    approved_simple_interests_mean approved_sk_id_prev_nunique refused_amt_application_mean
    refused_application_credit_diff_var refused_days_decision_max refused_name_contract_type_cash_loans_mean
    prev_consumer_amt_credit_sum prev_consumer_application_credit_ratio_mean
    prev_consumer_days_last_due_1st_version_max prev_consumer_simple_interests_var prev_cash_amt_credit_sum
    prev_cash_application_credit_ratio_mean prev_cash_days_last_due_1st_version_max prev_cash_simple_interests_var
    prev_last12m_amt_credit_sum prev_last12m_days_decision_min prev_last12m_name_contract_type_cash_loans_mean
    prev_last12m_simple_interests_mean prev_last24m_amt_credit_sum prev_last24m_days_decision_min
    prev_last24m_name_contract_type_cash_loans_mean prev_last24m_simple_interests_mean
""".split()

POS = """
    sk_id_curr pos_late_payment_mean pos_months_balance_size pos_months_balance_min pos_months_balance_max
    pos_sk_dpd_max pos_sk_dpd_mean pos_sk_dpd_sum pos_sk_dpd_var pos_sk_dpd_def_max pos_sk_dpd_def_mean
    pos_sk_dpd_def_sum pos_sk_id_prev_nunique pos_name_contract_status_active_mean
    pos_name_contract_status_completed_mean pos_loan_completed_mean pos_completed_before_mean
    pos_remaining_instalments pos_remaining_instalments_ratio late_payment_sum
""".split()

INSTALLMENTS = """
    sk_id_curr ins_amt_instalment_sum ins_amt_payment_min ins_amt_payment_max ins_amt_payment_mean
    ins_amt_payment_sum ins_days_entry_payment_max ins_dbd_mean ins_dpd_max ins_dpd_mean ins_dpd_var ins_dpd_15_mean
    ins_dpd_7_mean ins_late_payment_sum ins_late_payment_ratio_mean ins_paid_over_mean ins_payment_difference_mean
    ins_payment_ratio_mean ins_significant_late_payment_sum ins_sk_id_prev_size ins_sk_id_prev_nunique
    ins_36m_amt_payment_sum ins_36m_days_entry_payment_min ins_36m_dbd_var ins_36m_dpd_mean
    ins_36m_late_payment_mean ins_36m_payment_difference_mean ins_36m_payment_ratio_mean ins_36m_sk_id_prev_size
    ins_60m_amt_payment_sum ins_60m_days_entry_payment_min ins_60m_dbd_var ins_60m_dpd_mean
    ins_60m_late_payment_mean ins_60m_payment_difference_mean ins_60m_payment_ratio_mean ins_60m_sk_id_prev_size
    12_trend_dpd 12_trend_paid_over_amount 24_trend_dpd 24_trend_paid_over_amount 60_trend_dpd
    60_trend_paid_over_amount 120_trend_dpd 120_trend_paid_over_amount last_loan_dpd_sum last_loan_dpd_mean
    last_loan_dpd_std last_loan_late_payment_count last_loan_late_payment_mean last_loan_paid_over_amount_sum
    last_loan_paid_over_mean
""".split()

MATRIX = """
    sk_id_curr target code_gender organization_type amt_income_total amt_credit amt_annuity days_employed
    document_count ext_sources_mean credit_to_annuity_ratio group_ext_sources_median bureau_amt_credit_sum_mean
    bureau_ll_status_12345_mean bureau_sk_id_bureau_nunique bureau_active_amt_credit_sum_sum
    bureau_closed_days_credit_var bureau_consumer_debt_percentage_mean bureau_last12m_amt_credit_sum_debt_sum
    amt_credit_max_overdue bureau_debt_over_credit prev_sk_id_prev_nunique prev_name_contract_status_refused_mean
    prev_active_remaining_debt_sum total_repayment_ratio approved_amt_credit_mean refused_days_decision_max
    prev_cash_simple_interests_mean prev_last12m_amt_credit_sum pos_months_balance_size pos_sk_dpd_mean
    pos_name_contract_status_active_mean pos_loan_completed_mean pos_remaining_instalments late_payment_sum
    ins_amt_payment_mean ins_dpd_mean ins_payment_ratio_mean ins_sk_id_prev_size ins_36m_dpd_mean
    ins_60m_amt_payment_sum 12_trend_dpd last_loan_dpd_mean cc_late_payment_sum cc_limit_use_mean
    cc_last_amt_balance_mean ins_12m_limit_use_mean ins_48m_sk_dpd_sum bureau_income_credit_ratio
    bureau_active_credit_to_income_ratio current_to_approved_credit_mean_ratio payment_mean_to_annuity_ratio
    cta_credit_to_annuity_mean_ratio days_decision_mean_to_birth days_credit_mean_to_employed
""".split()

# One or two features from every block of the matrix.
EACH_BLOCK = """
    organization_type days_employed group_ext_sources_median bureau_amt_credit_sum_mean bureau_ll_status_12345_mean
    prev_name_contract_status_refused_mean prev_active_remaining_debt_sum pos_months_balance_size
    pos_name_contract_status_active_mean ins_dpd_mean cc_limit_use_mean payment_mean_to_annuity_ratio
""".split()
