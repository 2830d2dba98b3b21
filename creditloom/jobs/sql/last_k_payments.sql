-- Each applicant's twelve latest payments.
SELECT
    sk_id_curr, recency, sk_id_prev, num_instalment_number, days_instalment, days_entry_payment, amt_instalment,
    amt_payment
FROM $ranked_payments
WHERE recency <= 12
