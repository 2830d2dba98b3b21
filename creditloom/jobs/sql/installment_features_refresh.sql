-- Repayment features per applicant after the last month has been folded in.
SELECT
    sk_id_curr,
    count(*) AS ins_sk_id_prev_size,
    count(DISTINCT sk_id_prev) AS ins_sk_id_prev_nunique,
    min(amt_payment) AS ins_amt_payment_min,
    max(amt_payment) AS ins_amt_payment_max,
    avg(amt_payment) AS ins_amt_payment_mean,
    sum(coalesce(amt_payment, 0)) AS ins_amt_payment_sum,
    max(days_entry_payment) AS ins_days_entry_payment_max,
    max(dpd) AS ins_dpd_max,
    avg(dpd) AS ins_dpd_mean,
    var_samp(dpd) AS ins_dpd_var,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS origin
FROM (SELECT *, coalesce(days_entry_payment >= -30, false) AS is_new FROM $installment_metrics)
GROUP BY sk_id_curr
