-- Active and closed bureau loans per applicant.
SELECT
    sk_id_curr,
    max(amt_credit_max_overdue) FILTER (active) AS bureau_active_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (active) AS bureau_active_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (active) AS bureau_active_amt_credit_sum_max,
    sum(coalesce(amt_credit_sum, 0)) FILTER (active) AS bureau_active_amt_credit_sum_sum,
    avg(amt_credit_sum_debt) FILTER (active) AS bureau_active_amt_credit_sum_debt_mean,
    sum(coalesce(amt_credit_sum_debt, 0)) FILTER (active) AS bureau_active_amt_credit_sum_debt_sum,
    max(amt_credit_sum_overdue) FILTER (active) AS bureau_active_amt_credit_sum_overdue_max,
    avg(amt_credit_sum_overdue) FILTER (active) AS bureau_active_amt_credit_sum_overdue_mean,
    nullif(avg(credit_to_annuity_ratio) FILTER (active), 'nan') AS bureau_active_credit_to_annuity_ratio_mean,
    max(days_credit) FILTER (active) AS bureau_active_days_credit_max,
    avg(days_credit) FILTER (active) AS bureau_active_days_credit_mean,
    min(days_credit_enddate) FILTER (active) AS bureau_active_days_credit_enddate_min,
    max(days_credit_enddate) FILTER (active) AS bureau_active_days_credit_enddate_max,
    min(days_credit_update) FILTER (active) AS bureau_active_days_credit_update_min,
    avg(days_credit_update) FILTER (active) AS bureau_active_days_credit_update_mean,
    avg(debt_credit_diff) FILTER (active) AS bureau_active_debt_credit_diff_mean,
    nullif(avg(debt_percentage) FILTER (active), 'nan') AS bureau_active_debt_percentage_mean,
    avg(months_balance_mean) FILTER (active) AS bureau_active_months_balance_mean_mean,
    var_samp(months_balance_mean) FILTER (active) AS bureau_active_months_balance_mean_var,
    avg(months_balance_size) FILTER (active) AS bureau_active_months_balance_size_mean,
    CAST(sum(coalesce(months_balance_size, 0)) FILTER (active) AS BIGINT) AS bureau_active_months_balance_size_sum,
    max(amt_credit_max_overdue) FILTER (closed) AS bureau_closed_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (closed) AS bureau_closed_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (closed) AS bureau_closed_amt_credit_sum_max,
    avg(amt_credit_sum) FILTER (closed) AS bureau_closed_amt_credit_sum_mean,
    sum(coalesce(amt_credit_sum, 0)) FILTER (closed) AS bureau_closed_amt_credit_sum_sum,
    max(amt_credit_sum_debt) FILTER (closed) AS bureau_closed_amt_credit_sum_debt_max,
    sum(coalesce(amt_credit_sum_debt, 0)) FILTER (closed) AS bureau_closed_amt_credit_sum_debt_sum,
    avg(amt_credit_sum_overdue) FILTER (closed) AS bureau_closed_amt_credit_sum_overdue_mean,
    max(days_credit) FILTER (closed) AS bureau_closed_days_credit_max,
    var_samp(days_credit) FILTER (closed) AS bureau_closed_days_credit_var,
    max(days_credit_enddate) FILTER (closed) AS bureau_closed_days_credit_enddate_max,
    max(days_credit_update) FILTER (closed) AS bureau_closed_days_credit_update_max,
    avg(enddate_dif) FILTER (closed) AS bureau_closed_enddate_dif_mean,
    avg(status_12345) FILTER (closed) AS bureau_closed_status_12345_mean
FROM (SELECT *, credit_active = 'Active' AS active, credit_active = 'Closed' AS closed FROM $bureau_loans)
GROUP BY sk_id_curr
