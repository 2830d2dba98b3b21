-- Mean late months of each applicant's three highest-numbered loans.
SELECT sk_id_curr, avg(late_months) AS late_payment_sum
FROM (
    SELECT sk_id_curr, count(*) FILTER (sk_dpd > 0) AS late_months
    FROM pos_cash_balance
    GROUP BY sk_id_curr, sk_id_prev
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY sk_id_prev DESC) <= 3
)
GROUP BY sk_id_curr
