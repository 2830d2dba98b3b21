-- Payments on the loan with each applicant's latest instalment.
SELECT sk_id_curr, sk_id_prev, num_instalment_number, days_instalment, days_entry_payment, amt_instalment, amt_payment
FROM $ranked_payments
WHERE sk_id_prev = latest_loan
