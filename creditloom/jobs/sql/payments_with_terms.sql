-- Payments with the terms of their loan.
SELECT installments_payments.*, name_contract_type, amt_credit, cnt_payment, days_decision
FROM installments_payments LEFT JOIN previous_application USING (sk_id_prev)
