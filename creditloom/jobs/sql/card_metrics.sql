-- Derived measures per card statement.
SELECT
    sk_id_curr, sk_id_prev, months_balance, amt_receivable, limit_use, payment_div_min, drawing_limit_ratio,
    late_payment
FROM $card_months
