-- All card statements per applicant.
SELECT
    sk_id_curr,
    max(amt_balance) AS cc_amt_balance_max,
    max(amt_credit_limit_actual) AS cc_amt_credit_limit_actual_max,
    max(amt_drawings_atm_current) AS cc_amt_drawings_atm_current_max,
    sum(coalesce(amt_drawings_atm_current, 0)) AS cc_amt_drawings_atm_current_sum,
    max(amt_drawings_current) AS cc_amt_drawings_current_max,
    sum(coalesce(amt_drawings_current, 0)) AS cc_amt_drawings_current_sum,
    max(amt_drawings_pos_current) AS cc_amt_drawings_pos_current_max,
    sum(coalesce(amt_drawings_pos_current, 0)) AS cc_amt_drawings_pos_current_sum,
    max(amt_inst_min_regularity) AS cc_amt_inst_min_regularity_max,
    avg(amt_inst_min_regularity) AS cc_amt_inst_min_regularity_mean,
    max(amt_payment_total_current) AS cc_amt_payment_total_current_max,
    avg(amt_payment_total_current) AS cc_amt_payment_total_current_mean,
    sum(coalesce(amt_payment_total_current, 0)) AS cc_amt_payment_total_current_sum,
    var_samp(amt_payment_total_current) AS cc_amt_payment_total_current_var,
    max(amt_total_receivable) AS cc_amt_total_receivable_max,
    avg(amt_total_receivable) AS cc_amt_total_receivable_mean,
    max(cnt_drawings_atm_current) AS cc_cnt_drawings_atm_current_max,
    avg(cnt_drawings_atm_current) AS cc_cnt_drawings_atm_current_mean,
    CAST(sum(coalesce(cnt_drawings_atm_current, 0)) AS BIGINT) AS cc_cnt_drawings_atm_current_sum,
    max(cnt_drawings_current) AS cc_cnt_drawings_current_max,
    avg(cnt_drawings_current) AS cc_cnt_drawings_current_mean,
    CAST(sum(coalesce(cnt_drawings_current, 0)) AS BIGINT) AS cc_cnt_drawings_current_sum,
    avg(cnt_drawings_pos_current) AS cc_cnt_drawings_pos_current_mean,
    max(late_payment) AS cc_late_payment_max,
    CAST(sum(coalesce(late_payment, 0)) AS BIGINT) AS cc_late_payment_sum,
    max(limit_use) AS cc_limit_use_max,
    nullif(avg(limit_use), 'nan') AS cc_limit_use_mean,
    min(months_balance) AS cc_months_balance_min,
    min(payment_div_min) AS cc_payment_div_min_min,
    nullif(avg(payment_div_min), 'nan') AS cc_payment_div_min_mean,
    max(sk_dpd) AS cc_sk_dpd_max,
    avg(sk_dpd) AS cc_sk_dpd_mean,
    CAST(sum(coalesce(sk_dpd, 0)) AS BIGINT) AS cc_sk_dpd_sum,
    max(sk_dpd_def) AS cc_sk_dpd_def_max,
    CAST(sum(coalesce(sk_dpd_def, 0)) AS BIGINT) AS cc_sk_dpd_def_sum
FROM $card_months
GROUP BY sk_id_curr
