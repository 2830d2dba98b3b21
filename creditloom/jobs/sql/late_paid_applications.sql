-- Terms of the earlier applications whose loan was ever paid late.
SELECT sk_id_prev, sk_id_curr, name_contract_type, amt_credit, cnt_payment, days_decision
FROM previous_application
WHERE sk_id_prev IN (SELECT sk_id_prev FROM $late_paid_loans)
