-- Approved earlier applications per applicant.
SELECT
    sk_id_curr,
    min(amt_annuity) FILTER (approved) AS approved_amt_annuity_min,
    max(amt_annuity) FILTER (approved) AS approved_amt_annuity_max,
    avg(amt_annuity) FILTER (approved) AS approved_amt_annuity_mean,
    min(amt_credit) FILTER (approved) AS approved_amt_credit_min,
    max(amt_credit) FILTER (approved) AS approved_amt_credit_max,
    avg(amt_credit) FILTER (approved) AS approved_amt_credit_mean,
    max(amt_down_payment) FILTER (approved) AS approved_amt_down_payment_max,
    max(amt_goods_price) FILTER (approved) AS approved_amt_goods_price_max,
    max(application_credit_diff) FILTER (approved) AS approved_application_credit_diff_max,
    min(application_credit_ratio) FILTER (approved) AS approved_application_credit_ratio_min,
    max(application_credit_ratio) FILTER (approved) AS approved_application_credit_ratio_max,
    nullif(avg(application_credit_ratio) FILTER (approved), 'nan') AS approved_application_credit_ratio_mean,
    max(cnt_payment) FILTER (approved) AS approved_cnt_payment_max,
    avg(cnt_payment) FILTER (approved) AS approved_cnt_payment_mean,
    max(credit_to_annuity_ratio) FILTER (approved) AS approved_credit_to_annuity_ratio_max,
    nullif(avg(credit_to_annuity_ratio) FILTER (approved), 'nan') AS approved_credit_to_annuity_ratio_mean,
    min(days_decision) FILTER (approved) AS approved_days_decision_min,
    avg(days_decision) FILTER (approved) AS approved_days_decision_mean,
    max(days_first_drawing) FILTER (approved) AS approved_days_first_drawing_max,
    avg(days_first_drawing) FILTER (approved) AS approved_days_first_drawing_mean,
    min(days_first_due) FILTER (approved) AS approved_days_first_due_min,
    avg(days_first_due) FILTER (approved) AS approved_days_first_due_mean,
    max(days_last_due) FILTER (approved) AS approved_days_last_due_max,
    avg(days_last_due) FILTER (approved) AS approved_days_last_due_mean,
    min(days_last_due_1st_version) FILTER (approved) AS approved_days_last_due_1st_version_min,
    max(days_last_due_1st_version) FILTER (approved) AS approved_days_last_due_1st_version_max,
    avg(days_last_due_1st_version) FILTER (approved) AS approved_days_last_due_1st_version_mean,
    min(days_last_due_diff) FILTER (approved) AS approved_days_last_due_diff_min,
    max(days_last_due_diff) FILTER (approved) AS approved_days_last_due_diff_max,
    avg(days_last_due_diff) FILTER (approved) AS approved_days_last_due_diff_mean,
    avg(days_termination) FILTER (approved) AS approved_days_termination_mean,
    min(hour_appr_process_start) FILTER (approved) AS approved_hour_appr_process_start_min,
    max(hour_appr_process_start) FILTER (approved) AS approved_hour_appr_process_start_max,
    min(simple_interests) FILTER (approved) AS approved_simple_interests_min,
    max(simple_interests) FILTER (approved) AS approved_simple_interests_max,
    nullif(avg(simple_interests) FILTER (approved), 'nan') AS approved_simple_interests_mean,
    nullif(count(DISTINCT sk_id_prev) FILTER (approved), 0) AS approved_sk_id_prev_nunique
FROM (SELECT *, name_contract_status = 'Approved' AS approved FROM $priced_applications)
GROUP BY sk_id_curr
