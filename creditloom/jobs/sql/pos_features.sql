-- The point-of-sale and cash loan features that every data set has.
SELECT
    sk_id_curr, pos_late_payment_mean, pos_months_balance_size, pos_months_balance_min, pos_months_balance_max,
    pos_sk_dpd_max, pos_sk_dpd_mean, pos_sk_dpd_sum, pos_sk_dpd_var, pos_sk_dpd_def_max, pos_sk_dpd_def_mean,
    pos_sk_dpd_def_sum, pos_sk_id_prev_nunique, pos_name_contract_status_active_mean,
    pos_name_contract_status_completed_mean, pos_loan_completed_mean, pos_completed_before_mean,
    pos_remaining_instalments, pos_remaining_instalments_ratio, late_payment_sum
FROM $pos_overall
JOIN $pos_loan_completion USING (sk_id_curr)
JOIN $pos_recent_late USING (sk_id_curr)
