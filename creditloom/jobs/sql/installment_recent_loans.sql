-- Whole payment histories of the recently due loans per applicant.
SELECT
    sk_id_curr,
    min(amt_instalment) FILTER (last_due >= -1080) AS ins_36m_amt_instalment_min,
    max(amt_instalment) FILTER (last_due >= -1080) AS ins_36m_amt_instalment_max,
    avg(amt_instalment) FILTER (last_due >= -1080) AS ins_36m_amt_instalment_mean,
    sum(coalesce(amt_instalment, 0)) FILTER (last_due >= -1080) AS ins_36m_amt_instalment_sum,
    min(amt_payment) FILTER (last_due >= -1080) AS ins_36m_amt_payment_min,
    max(amt_payment) FILTER (last_due >= -1080) AS ins_36m_amt_payment_max,
    avg(amt_payment) FILTER (last_due >= -1080) AS ins_36m_amt_payment_mean,
    sum(coalesce(amt_payment, 0)) FILTER (last_due >= -1080) AS ins_36m_amt_payment_sum,
    min(days_entry_payment) FILTER (last_due >= -1080) AS ins_36m_days_entry_payment_min,
    max(days_entry_payment) FILTER (last_due >= -1080) AS ins_36m_days_entry_payment_max,
    avg(days_entry_payment) FILTER (last_due >= -1080) AS ins_36m_days_entry_payment_mean,
    max(dbd) FILTER (last_due >= -1080) AS ins_36m_dbd_max,
    avg(dbd) FILTER (last_due >= -1080) AS ins_36m_dbd_mean,
    var_samp(dbd) FILTER (last_due >= -1080) AS ins_36m_dbd_var,
    max(dpd) FILTER (last_due >= -1080) AS ins_36m_dpd_max,
    avg(dpd) FILTER (last_due >= -1080) AS ins_36m_dpd_mean,
    var_samp(dpd) FILTER (last_due >= -1080) AS ins_36m_dpd_var,
    avg(dpd_15) FILTER (last_due >= -1080) AS ins_36m_dpd_15_mean,
    avg(dpd_7) FILTER (last_due >= -1080) AS ins_36m_dpd_7_mean,
    avg(late_payment) FILTER (last_due >= -1080) AS ins_36m_late_payment_mean,
    nullif(avg(late_payment_ratio) FILTER (last_due >= -1080), 'nan') AS ins_36m_late_payment_ratio_mean,
    avg(payment_difference) FILTER (last_due >= -1080) AS ins_36m_payment_difference_mean,
    nullif(avg(payment_ratio) FILTER (last_due >= -1080), 'nan') AS ins_36m_payment_ratio_mean,
    avg(significant_late_payment) FILTER (last_due >= -1080) AS ins_36m_significant_late_payment_mean,
    nullif(count(*) FILTER (last_due >= -1080), 0) AS ins_36m_sk_id_prev_size,
    min(amt_instalment) FILTER (last_due >= -1800) AS ins_60m_amt_instalment_min,
    max(amt_instalment) FILTER (last_due >= -1800) AS ins_60m_amt_instalment_max,
    avg(amt_instalment) FILTER (last_due >= -1800) AS ins_60m_amt_instalment_mean,
    sum(coalesce(amt_instalment, 0)) FILTER (last_due >= -1800) AS ins_60m_amt_instalment_sum,
    min(amt_payment) FILTER (last_due >= -1800) AS ins_60m_amt_payment_min,
    max(amt_payment) FILTER (last_due >= -1800) AS ins_60m_amt_payment_max,
    avg(amt_payment) FILTER (last_due >= -1800) AS ins_60m_amt_payment_mean,
    sum(coalesce(amt_payment, 0)) FILTER (last_due >= -1800) AS ins_60m_amt_payment_sum,
    min(days_entry_payment) FILTER (last_due >= -1800) AS ins_60m_days_entry_payment_min,
    max(days_entry_payment) FILTER (last_due >= -1800) AS ins_60m_days_entry_payment_max,
    avg(days_entry_payment) FILTER (last_due >= -1800) AS ins_60m_days_entry_payment_mean,
    max(dbd) FILTER (last_due >= -1800) AS ins_60m_dbd_max,
    avg(dbd) FILTER (last_due >= -1800) AS ins_60m_dbd_mean,
    var_samp(dbd) FILTER (last_due >= -1800) AS ins_60m_dbd_var,
    max(dpd) FILTER (last_due >= -1800) AS ins_60m_dpd_max,
    avg(dpd) FILTER (last_due >= -1800) AS ins_60m_dpd_mean,
    var_samp(dpd) FILTER (last_due >= -1800) AS ins_60m_dpd_var,
    avg(dpd_15) FILTER (last_due >= -1800) AS ins_60m_dpd_15_mean,
    avg(dpd_7) FILTER (last_due >= -1800) AS ins_60m_dpd_7_mean,
    avg(late_payment) FILTER (last_due >= -1800) AS ins_60m_late_payment_mean,
    nullif(avg(late_payment_ratio) FILTER (last_due >= -1800), 'nan') AS ins_60m_late_payment_ratio_mean,
    avg(payment_difference) FILTER (last_due >= -1800) AS ins_60m_payment_difference_mean,
    nullif(avg(payment_ratio) FILTER (last_due >= -1800), 'nan') AS ins_60m_payment_ratio_mean,
    avg(significant_late_payment) FILTER (last_due >= -1800) AS ins_60m_significant_late_payment_mean,
    nullif(count(*) FILTER (last_due >= -1800), 0) AS ins_60m_sk_id_prev_size
FROM (SELECT *, max(days_instalment) OVER (PARTITION BY sk_id_prev) AS last_due FROM $installment_metrics)
GROUP BY sk_id_curr
