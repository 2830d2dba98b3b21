-- The headline bureau features.
SELECT
    sk_id_curr, bureau_amt_credit_max_overdue_max, bureau_amt_credit_sum_mean, bureau_amt_credit_sum_sum,
    bureau_amt_credit_sum_debt_sum, bureau_credit_active_active_mean, bureau_credit_type_consumer_credit_mean,
    bureau_days_credit_min, bureau_days_credit_mean, bureau_debt_credit_diff_mean, bureau_ll_debt_credit_diff_mean,
    bureau_ll_status_12345_mean, bureau_months_balance_mean_var, bureau_months_balance_size_sum,
    bureau_sk_id_bureau_nunique, bureau_status_0_mean, bureau_status_12345_mean, bureau_active_amt_credit_sum_sum,
    bureau_active_amt_credit_sum_debt_sum, bureau_active_credit_to_annuity_ratio_mean,
    bureau_active_days_credit_max, bureau_active_debt_percentage_mean, bureau_active_months_balance_size_sum,
    bureau_closed_amt_credit_sum_sum, bureau_closed_days_credit_var, bureau_closed_enddate_dif_mean,
    bureau_closed_status_12345_mean, bureau_consumer_amt_credit_sum_mean, bureau_consumer_days_credit_max,
    bureau_consumer_debt_percentage_mean, bureau_credit_amt_credit_sum_mean, bureau_credit_days_credit_max,
    bureau_credit_debt_percentage_mean, bureau_mortgage_amt_credit_sum_mean, bureau_mortgage_days_credit_max,
    bureau_mortgage_debt_percentage_mean, bureau_car_amt_credit_sum_mean, bureau_car_days_credit_max,
    bureau_car_debt_percentage_mean, bureau_microloan_amt_credit_sum_mean, bureau_microloan_days_credit_max,
    bureau_microloan_debt_percentage_mean, bureau_last6m_amt_credit_sum_sum, bureau_last6m_amt_credit_sum_debt_sum,
    bureau_last6m_debt_percentage_mean, bureau_last6m_status_12345_mean, bureau_last12m_amt_credit_sum_sum,
    bureau_last12m_amt_credit_sum_debt_sum, bureau_last12m_debt_percentage_mean, bureau_last12m_status_12345_mean,
    amt_credit_max_overdue, bureau_debt_over_credit, bureau_active_debt_over_credit
FROM $all_bureau_features
