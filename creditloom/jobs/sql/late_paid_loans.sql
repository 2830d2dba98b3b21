-- Loans with a payment after its due day.
SELECT DISTINCT sk_id_curr, sk_id_prev
FROM installments_payments
WHERE days_entry_payment > days_instalment
