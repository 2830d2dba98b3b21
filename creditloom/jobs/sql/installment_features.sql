-- The headline repayment features.
SELECT
    sk_id_curr, ins_amt_instalment_sum, ins_amt_payment_min, ins_amt_payment_max, ins_amt_payment_mean,
    ins_amt_payment_sum, ins_days_entry_payment_max, ins_dbd_mean, ins_dpd_max, ins_dpd_mean, ins_dpd_var,
    ins_dpd_15_mean, ins_dpd_7_mean, ins_late_payment_sum, ins_late_payment_ratio_mean, ins_paid_over_mean,
    ins_payment_difference_mean, ins_payment_ratio_mean, ins_significant_late_payment_sum, ins_sk_id_prev_size,
    ins_sk_id_prev_nunique, ins_36m_amt_payment_sum, ins_36m_days_entry_payment_min, ins_36m_dbd_var,
    ins_36m_dpd_mean, ins_36m_late_payment_mean, ins_36m_payment_difference_mean, ins_36m_payment_ratio_mean,
    ins_36m_sk_id_prev_size, ins_60m_amt_payment_sum, ins_60m_days_entry_payment_min, ins_60m_dbd_var,
    ins_60m_dpd_mean, ins_60m_late_payment_mean, ins_60m_payment_difference_mean, ins_60m_payment_ratio_mean,
    ins_60m_sk_id_prev_size, "12_trend_dpd", "12_trend_paid_over_amount", "24_trend_dpd",
    "24_trend_paid_over_amount", "60_trend_dpd", "60_trend_paid_over_amount", "120_trend_dpd",
    "120_trend_paid_over_amount", last_loan_dpd_sum, last_loan_dpd_mean, last_loan_dpd_std,
    last_loan_late_payment_count, last_loan_late_payment_mean, last_loan_paid_over_amount_sum,
    last_loan_paid_over_mean
FROM $all_installment_features
