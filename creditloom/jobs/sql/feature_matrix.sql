-- The headline columns of the feature matrix.
SELECT
    sk_id_curr, target, code_gender, organization_type, amt_income_total, amt_credit, amt_annuity, days_employed,
    document_count, ext_sources_mean, credit_to_annuity_ratio, group_ext_sources_median, bureau_amt_credit_sum_mean,
    bureau_ll_status_12345_mean, bureau_sk_id_bureau_nunique, bureau_active_amt_credit_sum_sum,
    bureau_closed_days_credit_var, bureau_consumer_debt_percentage_mean, bureau_last12m_amt_credit_sum_debt_sum,
    amt_credit_max_overdue, bureau_debt_over_credit, prev_sk_id_prev_nunique,
    prev_name_contract_status_refused_mean, prev_active_remaining_debt_sum, total_repayment_ratio,
    approved_amt_credit_mean, refused_days_decision_max, prev_cash_simple_interests_mean,
    prev_last12m_amt_credit_sum, pos_months_balance_size, pos_sk_dpd_mean, pos_name_contract_status_active_mean,
    pos_loan_completed_mean, pos_remaining_instalments, late_payment_sum, ins_amt_payment_mean, ins_dpd_mean,
    ins_payment_ratio_mean, ins_sk_id_prev_size, ins_36m_dpd_mean, ins_60m_amt_payment_sum, "12_trend_dpd",
    last_loan_dpd_mean, cc_late_payment_sum, cc_limit_use_mean, cc_last_amt_balance_mean, ins_12m_limit_use_mean,
    ins_48m_sk_dpd_sum, bureau_income_credit_ratio, bureau_active_credit_to_income_ratio,
    current_to_approved_credit_mean_ratio, payment_mean_to_annuity_ratio, cta_credit_to_annuity_mean_ratio,
    days_decision_mean_to_birth, days_credit_mean_to_employed
FROM $all_features
