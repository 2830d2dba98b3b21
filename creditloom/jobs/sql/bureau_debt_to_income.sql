-- Bureau credit and debt against income per applicant.
SELECT
    sk_id_curr,
    amt_income_total,
    nullif(count(*) FILTER (sk_id_bureau IS NOT NULL), 0) AS total_loans,
    sum(coalesce(amt_credit_sum, 0)) FILTER (sk_id_bureau IS NOT NULL) AS total_credit,
    sum(coalesce(amt_credit_sum_debt, 0)) FILTER (sk_id_bureau IS NOT NULL) AS total_debt,
    nullif(total_debt / amt_income_total, 'nan') AS total_debt_to_income,
    nullif(count(*) FILTER (credit_active = 'Active'), 0) AS active_loans,
    sum(coalesce(amt_credit_sum, 0)) FILTER (credit_active = 'Active') AS active_credit,
    sum(coalesce(amt_credit_sum_debt, 0)) FILTER (credit_active = 'Active') AS active_debt,
    nullif(active_debt / amt_income_total, 'nan') AS active_debt_to_income,
    nullif(count(*) FILTER (days_credit >= -360), 0) AS last12m_loans,
    sum(coalesce(amt_credit_sum, 0)) FILTER (days_credit >= -360) AS last12m_credit,
    sum(coalesce(amt_credit_sum_debt, 0)) FILTER (days_credit >= -360) AS last12m_debt,
    nullif(last12m_debt / amt_income_total, 'nan') AS last12m_debt_to_income
FROM $applicants LEFT JOIN bureau USING (sk_id_curr)
GROUP BY sk_id_curr, amt_income_total
