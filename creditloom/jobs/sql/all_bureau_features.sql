-- The stored table of bureau features.
SELECT
    *,
    nullif(bureau_amt_credit_sum_debt_sum / bureau_amt_credit_sum_sum, 'nan') AS bureau_debt_over_credit,
    nullif(bureau_active_amt_credit_sum_debt_sum / bureau_active_amt_credit_sum_sum, 'nan')
        AS bureau_active_debt_over_credit
FROM $bureau_overall
JOIN $bureau_by_status USING (sk_id_curr)
JOIN $bureau_by_loan_type USING (sk_id_curr)
JOIN $bureau_recent USING (sk_id_curr)
JOIN $bureau_last_overdue USING (sk_id_curr)
