-- Slopes of balance and limit over each card's statements, oldest first.
SELECT
    sk_id_curr,
    sk_id_prev,
    CASE WHEN count(amt_balance) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
        ELSE regr_slope(amt_balance, place) END AS balance_trend,
    CASE WHEN count(amt_credit_limit_actual) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
        ELSE regr_slope(amt_credit_limit_actual, place) END AS limit_trend
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sk_id_curr, sk_id_prev
        ORDER BY months_balance, amt_balance NULLS LAST, amt_credit_limit_actual NULLS LAST
    ) AS place
    FROM credit_card_balance
)
GROUP BY sk_id_curr, sk_id_prev
