-- Consumer-loan and cash-loan applications per applicant.
SELECT
    sk_id_curr,
    max(amt_annuity) FILTER (consumer) AS prev_consumer_amt_annuity_max,
    avg(amt_annuity) FILTER (consumer) AS prev_consumer_amt_annuity_mean,
    sum(coalesce(amt_credit, 0)) FILTER (consumer) AS prev_consumer_amt_credit_sum,
    min(application_credit_diff) FILTER (consumer) AS prev_consumer_application_credit_diff_min,
    var_samp(application_credit_diff) FILTER (consumer) AS prev_consumer_application_credit_diff_var,
    min(application_credit_ratio) FILTER (consumer) AS prev_consumer_application_credit_ratio_min,
    max(application_credit_ratio) FILTER (consumer) AS prev_consumer_application_credit_ratio_max,
    nullif(avg(application_credit_ratio) FILTER (consumer), 'nan') AS prev_consumer_application_credit_ratio_mean,
    avg(cnt_payment) FILTER (consumer) AS prev_consumer_cnt_payment_mean,
    max(days_decision) FILTER (consumer) AS prev_consumer_days_decision_max,
    max(days_last_due_1st_version) FILTER (consumer) AS prev_consumer_days_last_due_1st_version_max,
    avg(days_last_due_1st_version) FILTER (consumer) AS prev_consumer_days_last_due_1st_version_mean,
    min(simple_interests) FILTER (consumer) AS prev_consumer_simple_interests_min,
    max(simple_interests) FILTER (consumer) AS prev_consumer_simple_interests_max,
    nullif(avg(simple_interests) FILTER (consumer), 'nan') AS prev_consumer_simple_interests_mean,
    nullif(var_samp(simple_interests) FILTER (consumer), 'nan') AS prev_consumer_simple_interests_var,
    max(amt_annuity) FILTER (cash) AS prev_cash_amt_annuity_max,
    avg(amt_annuity) FILTER (cash) AS prev_cash_amt_annuity_mean,
    sum(coalesce(amt_credit, 0)) FILTER (cash) AS prev_cash_amt_credit_sum,
    min(application_credit_diff) FILTER (cash) AS prev_cash_application_credit_diff_min,
    var_samp(application_credit_diff) FILTER (cash) AS prev_cash_application_credit_diff_var,
    min(application_credit_ratio) FILTER (cash) AS prev_cash_application_credit_ratio_min,
    max(application_credit_ratio) FILTER (cash) AS prev_cash_application_credit_ratio_max,
    nullif(avg(application_credit_ratio) FILTER (cash), 'nan') AS prev_cash_application_credit_ratio_mean,
    avg(cnt_payment) FILTER (cash) AS prev_cash_cnt_payment_mean,
    max(days_decision) FILTER (cash) AS prev_cash_days_decision_max,
    max(days_last_due_1st_version) FILTER (cash) AS prev_cash_days_last_due_1st_version_max,
    avg(days_last_due_1st_version) FILTER (cash) AS prev_cash_days_last_due_1st_version_mean,
    min(simple_interests) FILTER (cash) AS prev_cash_simple_interests_min,
    max(simple_interests) FILTER (cash) AS prev_cash_simple_interests_max,
    nullif(avg(simple_interests) FILTER (cash), 'nan') AS prev_cash_simple_interests_mean,
    nullif(var_samp(simple_interests) FILTER (cash), 'nan') AS prev_cash_simple_interests_var
FROM (
    SELECT *, name_contract_type = 'Consumer loans' AS consumer, name_contract_type = 'Cash loans' AS cash
    FROM $dated_applications
)
GROUP BY sk_id_curr
