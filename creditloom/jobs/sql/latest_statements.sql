-- Each card's latest statement.
SELECT sk_id_curr, sk_id_prev, months_balance, amt_balance, amt_credit_limit_actual, sk_dpd, limit_use
FROM $card_months
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr, sk_id_prev
    ORDER BY months_balance DESC, amt_balance DESC NULLS LAST, amt_credit_limit_actual DESC NULLS LAST, sk_dpd DESC NULLS LAST
) = 1
