-- All payments per applicant.
SELECT
    sk_id_curr,
    min(amt_instalment) AS ins_amt_instalment_min,
    max(amt_instalment) AS ins_amt_instalment_max,
    avg(amt_instalment) AS ins_amt_instalment_mean,
    sum(coalesce(amt_instalment, 0)) AS ins_amt_instalment_sum,
    min(amt_payment) AS ins_amt_payment_min,
    max(amt_payment) AS ins_amt_payment_max,
    avg(amt_payment) AS ins_amt_payment_mean,
    sum(coalesce(amt_payment, 0)) AS ins_amt_payment_sum,
    min(days_entry_payment) AS ins_days_entry_payment_min,
    max(days_entry_payment) AS ins_days_entry_payment_max,
    avg(days_entry_payment) AS ins_days_entry_payment_mean,
    max(dbd) AS ins_dbd_max,
    avg(dbd) AS ins_dbd_mean,
    var_samp(dbd) AS ins_dbd_var,
    max(dpd) AS ins_dpd_max,
    avg(dpd) AS ins_dpd_mean,
    var_samp(dpd) AS ins_dpd_var,
    avg(dpd_15) AS ins_dpd_15_mean,
    avg(dpd_7) AS ins_dpd_7_mean,
    avg(late_payment) AS ins_late_payment_mean,
    CAST(sum(coalesce(late_payment, 0)) AS BIGINT) AS ins_late_payment_sum,
    nullif(avg(late_payment_ratio), 'nan') AS ins_late_payment_ratio_mean,
    avg(paid_over) AS ins_paid_over_mean,
    avg(payment_difference) AS ins_payment_difference_mean,
    nullif(avg(payment_ratio), 'nan') AS ins_payment_ratio_mean,
    avg(significant_late_payment) AS ins_significant_late_payment_mean,
    CAST(sum(coalesce(significant_late_payment, 0)) AS BIGINT) AS ins_significant_late_payment_sum,
    count(*) AS ins_sk_id_prev_size,
    count(DISTINCT sk_id_prev) AS ins_sk_id_prev_nunique
FROM $installment_metrics
GROUP BY sk_id_curr
