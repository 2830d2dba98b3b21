-- All statements of the cards reported in the last year.
SELECT sk_id_curr, sk_id_prev, months_balance, amt_balance, amt_credit_limit_actual, sk_dpd
FROM $card_months
WHERE last_month >= -12
