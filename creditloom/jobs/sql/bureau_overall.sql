-- All bureau loans per applicant.
SELECT
    sk_id_curr,
    avg(amt_annuity) AS bureau_amt_annuity_mean,
    max(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_mean,
    max(amt_credit_sum) AS bureau_amt_credit_sum_max,
    avg(amt_credit_sum) AS bureau_amt_credit_sum_mean,
    sum(coalesce(amt_credit_sum, 0)) AS bureau_amt_credit_sum_sum,
    max(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_max,
    avg(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_mean,
    sum(coalesce(amt_credit_sum_debt, 0)) AS bureau_amt_credit_sum_debt_sum,
    max(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue_max,
    avg(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue_mean,
    sum(coalesce(amt_credit_sum_overdue, 0)) AS bureau_amt_credit_sum_overdue_sum,
    avg(if(credit_active = 'Active', 1, 0)) AS bureau_credit_active_active_mean,
    avg(if(credit_active = 'Closed', 1, 0)) AS bureau_credit_active_closed_mean,
    avg(if(credit_active = 'Sold', 1, 0)) AS bureau_credit_active_sold_mean,
    avg(if(credit_type = 'Car loan', 1, 0)) AS bureau_credit_type_car_loan_mean,
    avg(if(credit_type = 'Consumer credit', 1, 0)) AS bureau_credit_type_consumer_credit_mean,
    avg(if(credit_type = 'Credit card', 1, 0)) AS bureau_credit_type_credit_card_mean,
    avg(if(credit_type = 'Microloan', 1, 0)) AS bureau_credit_type_microloan_mean,
    avg(if(credit_type = 'Mortgage', 1, 0)) AS bureau_credit_type_mortgage_mean,
    min(days_credit) AS bureau_days_credit_min,
    max(days_credit) AS bureau_days_credit_max,
    avg(days_credit) AS bureau_days_credit_mean,
    min(days_credit_enddate) AS bureau_days_credit_enddate_min,
    max(days_credit_enddate) AS bureau_days_credit_enddate_max,
    avg(debt_credit_diff) AS bureau_debt_credit_diff_mean,
    sum(coalesce(debt_credit_diff, 0)) AS bureau_debt_credit_diff_sum,
    avg(ll_amt_credit_sum_overdue) AS bureau_ll_amt_credit_sum_overdue_mean,
    avg(ll_debt_credit_diff) AS bureau_ll_debt_credit_diff_mean,
    avg(ll_status_12345) AS bureau_ll_status_12345_mean,
    avg(months_balance_mean) AS bureau_months_balance_mean_mean,
    var_samp(months_balance_mean) AS bureau_months_balance_mean_var,
    avg(months_balance_size) AS bureau_months_balance_size_mean,
    CAST(sum(coalesce(months_balance_size, 0)) AS BIGINT) AS bureau_months_balance_size_sum,
    count(DISTINCT sk_id_bureau) AS bureau_sk_id_bureau_nunique,
    avg(status_0) AS bureau_status_0_mean,
    avg(status_1) AS bureau_status_1_mean,
    avg(status_12345) AS bureau_status_12345_mean,
    avg(status_c) AS bureau_status_c_mean,
    avg(status_x) AS bureau_status_x_mean
FROM $bureau_loans JOIN (SELECT sk_id_bureau, COLUMNS('^ll_') FROM $bureau_loan_length_means) USING (sk_id_bureau)
GROUP BY sk_id_curr
