-- Late-payment features with lateness after the due day.
SELECT
    sk_id_curr,
    count(*) AS payments,
    count(*) FILTER (late) AS late_payment_sum,
    late_payment_sum / payments AS late_payment_mean,
    count(*) FILTER (late_ratio > 0.05) AS significant_late_payment_sum,
    significant_late_payment_sum / payments AS significant_late_payment_mean,
    nullif(avg(late_ratio), 'nan') AS late_payment_ratio_mean
FROM (
    SELECT
        sk_id_curr,
        days_entry_payment > days_instalment AS late,
        if(late, nullif(amt_payment / amt_instalment, 'nan'), 0) AS late_ratio
    FROM installments_payments
)
GROUP BY sk_id_curr
