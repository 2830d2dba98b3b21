-- Derived measures per payment.
SELECT
    *,
    amt_instalment - amt_payment_grouped AS payment_difference,
    nullif(amt_instalment / amt_payment_grouped, 'nan') AS payment_ratio,
    amt_payment - amt_instalment AS paid_over_amount,
    if(paid_over_amount > 0, 1, 0) AS paid_over,
    if(days_entry_payment < days_instalment, 0, CAST(days_entry_payment AS BIGINT) - days_instalment) AS dpd,
    if(days_instalment < days_entry_payment, 0, CAST(days_instalment AS BIGINT) - days_entry_payment) AS dbd,
    if(dbd > 0, 1, 0) AS late_payment,
    nullif(amt_payment / amt_instalment, 'nan') AS instalment_payment_ratio,
    if(late_payment = 1, instalment_payment_ratio, 0) AS late_payment_ratio,
    if(late_payment_ratio > 0.05, 1, 0) AS significant_late_payment,
    if(dpd >= 7, 1, 0) AS dpd_7,
    if(dpd >= 15, 1, 0) AS dpd_15
FROM (
    SELECT *, sum(coalesce(amt_payment, 0)) OVER (PARTITION BY sk_id_prev, num_instalment_number) AS amt_payment_grouped
    FROM installments_payments
)
