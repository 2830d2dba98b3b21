-- All earlier applications per applicant.
SELECT
    sk_id_curr,
    min(amt_annuity) AS prev_amt_annuity_min,
    max(amt_annuity) AS prev_amt_annuity_max,
    avg(amt_annuity) AS prev_amt_annuity_mean,
    max(amt_down_payment) AS prev_amt_down_payment_max,
    avg(amt_down_payment) AS prev_amt_down_payment_mean,
    min(application_credit_diff) AS prev_application_credit_diff_min,
    max(application_credit_diff) AS prev_application_credit_diff_max,
    avg(application_credit_diff) AS prev_application_credit_diff_mean,
    min(application_credit_ratio) AS prev_application_credit_ratio_min,
    max(application_credit_ratio) AS prev_application_credit_ratio_max,
    nullif(avg(application_credit_ratio), 'nan') AS prev_application_credit_ratio_mean,
    nullif(var_samp(application_credit_ratio), 'nan') AS prev_application_credit_ratio_var,
    max(cnt_payment) AS prev_cnt_payment_max,
    avg(cnt_payment) AS prev_cnt_payment_mean,
    max(credit_to_annuity_ratio) AS prev_credit_to_annuity_ratio_max,
    nullif(avg(credit_to_annuity_ratio), 'nan') AS prev_credit_to_annuity_ratio_mean,
    min(days_decision) AS prev_days_decision_min,
    max(days_decision) AS prev_days_decision_max,
    avg(days_decision) AS prev_days_decision_mean,
    max(days_termination) AS prev_days_termination_max,
    nullif(avg(down_payment_to_credit), 'nan') AS prev_down_payment_to_credit_mean,
    min(hour_appr_process_start) AS prev_hour_appr_process_start_min,
    max(hour_appr_process_start) AS prev_hour_appr_process_start_max,
    avg(hour_appr_process_start) AS prev_hour_appr_process_start_mean,
    max(rate_down_payment) AS prev_rate_down_payment_max,
    avg(rate_down_payment) AS prev_rate_down_payment_mean,
    count(DISTINCT sk_id_prev) AS prev_sk_id_prev_nunique
FROM $dated_applications
GROUP BY sk_id_curr
