-- The headline features of earlier applications.
SELECT
    sk_id_curr, prev_amt_annuity_mean, prev_application_credit_diff_mean, prev_application_credit_ratio_var,
    prev_credit_to_annuity_ratio_mean, prev_days_decision_max, prev_days_termination_max,
    prev_down_payment_to_credit_mean, prev_sk_id_prev_nunique, prev_name_contract_status_approved_mean,
    prev_name_contract_status_refused_mean, prev_name_contract_type_consumer_loans_mean,
    prev_name_contract_type_cash_loans_mean, prev_name_contract_type_revolving_loans_mean,
    prev_active_amt_credit_sum, prev_active_amt_payment_sum, prev_active_days_last_due_1st_version_max,
    prev_active_instalment_payment_diff_mean, prev_active_remaining_debt_sum, prev_active_repayment_ratio_mean,
    prev_active_sk_id_prev_nunique, total_repayment_ratio, approved_amt_annuity_mean, approved_amt_credit_mean,
    approved_credit_to_annuity_ratio_mean, approved_days_decision_mean, approved_days_last_due_max,
    approved_days_last_due_diff_mean, approved_simple_interests_mean, approved_sk_id_prev_nunique,
    refused_amt_application_mean, refused_application_credit_diff_var, refused_days_decision_max,
    refused_name_contract_type_cash_loans_mean, prev_consumer_amt_credit_sum,
    prev_consumer_application_credit_ratio_mean, prev_consumer_days_last_due_1st_version_max,
    prev_consumer_simple_interests_var, prev_cash_amt_credit_sum, prev_cash_application_credit_ratio_mean,
    prev_cash_days_last_due_1st_version_max, prev_cash_simple_interests_var, prev_last12m_amt_credit_sum,
    prev_last12m_days_decision_min, prev_last12m_name_contract_type_cash_loans_mean,
    prev_last12m_simple_interests_mean, prev_last24m_amt_credit_sum, prev_last24m_days_decision_min,
    prev_last24m_name_contract_type_cash_loans_mean, prev_last24m_simple_interests_mean
FROM $all_previous_features
