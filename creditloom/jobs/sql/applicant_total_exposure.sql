-- Debt on bureau loans, running loans and cards against income per applicant.
SELECT
    sk_id_curr,
    coalesce(elsewhere, 0) AS bureau_debt,
    coalesce(unpaid, 0) AS loan_debt,
    coalesce(drawn, 0) AS card_debt,
    bureau_debt + loan_debt + card_debt AS total_debt,
    nullif(total_debt / amt_income_total, 'nan') AS debt_to_income
FROM $applicants
LEFT JOIN (
    SELECT sk_id_curr, sum(amt_credit_sum_debt) AS elsewhere FROM bureau WHERE credit_active = 'Active' GROUP BY ALL
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, sum(greatest(amt_credit - coalesce(paid, 0), 0)) AS unpaid
    FROM previous_application
    LEFT JOIN (SELECT sk_id_prev, sum(amt_payment) AS paid FROM installments_payments GROUP BY ALL) USING (sk_id_prev)
    WHERE name_contract_status = 'Approved' AND days_last_due = 365243
        AND name_contract_type IS DISTINCT FROM 'Revolving loans'
    GROUP BY ALL
) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, sum(amt_balance) AS drawn FROM $latest_statements GROUP BY ALL) USING (sk_id_curr)
