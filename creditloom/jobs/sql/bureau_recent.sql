-- Bureau loans of the last six and twelve months per applicant.
SELECT
    sk_id_curr,
    max(amt_credit_max_overdue) FILTER (days_credit >= -180) AS bureau_last6m_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (days_credit >= -180) AS bureau_last6m_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (days_credit >= -180) AS bureau_last6m_amt_credit_sum_max,
    sum(coalesce(amt_credit_sum, 0)) FILTER (days_credit >= -180) AS bureau_last6m_amt_credit_sum_sum,
    avg(amt_credit_sum_debt) FILTER (days_credit >= -180) AS bureau_last6m_amt_credit_sum_debt_mean,
    sum(coalesce(amt_credit_sum_debt, 0)) FILTER (days_credit >= -180) AS bureau_last6m_amt_credit_sum_debt_sum,
    avg(amt_credit_sum_overdue) FILTER (days_credit >= -180) AS bureau_last6m_amt_credit_sum_overdue_mean,
    avg(debt_credit_diff) FILTER (days_credit >= -180) AS bureau_last6m_debt_credit_diff_mean,
    nullif(avg(debt_percentage) FILTER (days_credit >= -180), 'nan') AS bureau_last6m_debt_percentage_mean,
    avg(status_0) FILTER (days_credit >= -180) AS bureau_last6m_status_0_mean,
    avg(status_12345) FILTER (days_credit >= -180) AS bureau_last6m_status_12345_mean,
    max(amt_credit_max_overdue) FILTER (days_credit >= -360) AS bureau_last12m_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (days_credit >= -360) AS bureau_last12m_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (days_credit >= -360) AS bureau_last12m_amt_credit_sum_max,
    sum(coalesce(amt_credit_sum, 0)) FILTER (days_credit >= -360) AS bureau_last12m_amt_credit_sum_sum,
    avg(amt_credit_sum_debt) FILTER (days_credit >= -360) AS bureau_last12m_amt_credit_sum_debt_mean,
    sum(coalesce(amt_credit_sum_debt, 0)) FILTER (days_credit >= -360) AS bureau_last12m_amt_credit_sum_debt_sum,
    avg(amt_credit_sum_overdue) FILTER (days_credit >= -360) AS bureau_last12m_amt_credit_sum_overdue_mean,
    avg(debt_credit_diff) FILTER (days_credit >= -360) AS bureau_last12m_debt_credit_diff_mean,
    nullif(avg(debt_percentage) FILTER (days_credit >= -360), 'nan') AS bureau_last12m_debt_percentage_mean,
    avg(status_0) FILTER (days_credit >= -360) AS bureau_last12m_status_0_mean,
    avg(status_12345) FILTER (days_credit >= -360) AS bureau_last12m_status_12345_mean
FROM $bureau_loans
GROUP BY sk_id_curr
