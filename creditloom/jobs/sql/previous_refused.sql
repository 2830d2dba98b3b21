-- Refused earlier applications per applicant.
SELECT
    sk_id_curr,
    max(amt_application) FILTER (refused) AS refused_amt_application_max,
    avg(amt_application) FILTER (refused) AS refused_amt_application_mean,
    min(amt_credit) FILTER (refused) AS refused_amt_credit_min,
    max(amt_credit) FILTER (refused) AS refused_amt_credit_max,
    min(application_credit_diff) FILTER (refused) AS refused_application_credit_diff_min,
    max(application_credit_diff) FILTER (refused) AS refused_application_credit_diff_max,
    avg(application_credit_diff) FILTER (refused) AS refused_application_credit_diff_mean,
    var_samp(application_credit_diff) FILTER (refused) AS refused_application_credit_diff_var,
    min(application_credit_ratio) FILTER (refused) AS refused_application_credit_ratio_min,
    nullif(avg(application_credit_ratio) FILTER (refused), 'nan') AS refused_application_credit_ratio_mean,
    max(cnt_payment) FILTER (refused) AS refused_cnt_payment_max,
    avg(cnt_payment) FILTER (refused) AS refused_cnt_payment_mean,
    min(days_decision) FILTER (refused) AS refused_days_decision_min,
    max(days_decision) FILTER (refused) AS refused_days_decision_max,
    avg(days_decision) FILTER (refused) AS refused_days_decision_mean,
    avg(if(name_contract_type = 'Cash loans', 1, 0)) FILTER (refused) AS refused_name_contract_type_cash_loans_mean,
    avg(if(name_contract_type = 'Consumer loans', 1, 0)) FILTER (refused)
        AS refused_name_contract_type_consumer_loans_mean,
    avg(if(name_contract_type = 'Revolving loans', 1, 0)) FILTER (refused)
        AS refused_name_contract_type_revolving_loans_mean
FROM (SELECT *, name_contract_status = 'Refused' AS refused FROM $priced_applications)
GROUP BY sk_id_curr
