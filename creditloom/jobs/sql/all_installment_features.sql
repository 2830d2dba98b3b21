-- The stored table of repayment features.
SELECT *
FROM $installment_overall
JOIN $installment_recent_loans USING (sk_id_curr)
JOIN $installment_trends USING (sk_id_curr)
JOIN $installment_last_loan USING (sk_id_curr)
