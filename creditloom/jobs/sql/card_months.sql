-- Card statements with their derived measures and the card's latest month.
SELECT
    *,
    amt_recivable AS amt_receivable,
    nullif(amt_balance / amt_credit_limit_actual, 'nan') AS limit_use,
    nullif(amt_payment_current / amt_inst_min_regularity, 'nan') AS payment_div_min,
    nullif(amt_drawings_atm_current / amt_credit_limit_actual, 'nan') AS drawing_limit_ratio,
    if(sk_dpd > 0, 1, 0) AS late_payment,
    max(months_balance) OVER (PARTITION BY sk_id_curr, sk_id_prev) AS last_month
FROM credit_card_balance
