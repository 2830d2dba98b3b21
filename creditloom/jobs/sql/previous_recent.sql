-- Earlier applications of the last 12 and 24 months per applicant.
SELECT
    sk_id_curr,
    max(amt_annuity) FILTER (days_decision >= -360) AS prev_last12m_amt_annuity_max,
    avg(amt_annuity) FILTER (days_decision >= -360) AS prev_last12m_amt_annuity_mean,
    sum(coalesce(amt_credit, 0)) FILTER (days_decision >= -360) AS prev_last12m_amt_credit_sum,
    min(application_credit_diff) FILTER (days_decision >= -360) AS prev_last12m_application_credit_diff_min,
    min(application_credit_ratio) FILTER (days_decision >= -360) AS prev_last12m_application_credit_ratio_min,
    max(application_credit_ratio) FILTER (days_decision >= -360) AS prev_last12m_application_credit_ratio_max,
    nullif(avg(application_credit_ratio) FILTER (days_decision >= -360), 'nan')
        AS prev_last12m_application_credit_ratio_mean,
    min(days_decision) FILTER (days_decision >= -360) AS prev_last12m_days_decision_min,
    avg(days_decision) FILTER (days_decision >= -360) AS prev_last12m_days_decision_mean,
    min(days_last_due_1st_version) FILTER (days_decision >= -360) AS prev_last12m_days_last_due_1st_version_min,
    max(days_last_due_1st_version) FILTER (days_decision >= -360) AS prev_last12m_days_last_due_1st_version_max,
    avg(days_last_due_1st_version) FILTER (days_decision >= -360) AS prev_last12m_days_last_due_1st_version_mean,
    avg(if(name_contract_type = 'Cash loans', 1, 0)) FILTER (days_decision >= -360)
        AS prev_last12m_name_contract_type_cash_loans_mean,
    avg(if(name_contract_type = 'Consumer loans', 1, 0)) FILTER (days_decision >= -360)
        AS prev_last12m_name_contract_type_consumer_loans_mean,
    avg(if(name_contract_type = 'Revolving loans', 1, 0)) FILTER (days_decision >= -360)
        AS prev_last12m_name_contract_type_revolving_loans_mean,
    max(simple_interests) FILTER (days_decision >= -360) AS prev_last12m_simple_interests_max,
    nullif(avg(simple_interests) FILTER (days_decision >= -360), 'nan') AS prev_last12m_simple_interests_mean,
    max(amt_annuity) FILTER (days_decision >= -720) AS prev_last24m_amt_annuity_max,
    avg(amt_annuity) FILTER (days_decision >= -720) AS prev_last24m_amt_annuity_mean,
    sum(coalesce(amt_credit, 0)) FILTER (days_decision >= -720) AS prev_last24m_amt_credit_sum,
    min(application_credit_diff) FILTER (days_decision >= -720) AS prev_last24m_application_credit_diff_min,
    min(application_credit_ratio) FILTER (days_decision >= -720) AS prev_last24m_application_credit_ratio_min,
    max(application_credit_ratio) FILTER (days_decision >= -720) AS prev_last24m_application_credit_ratio_max,
    nullif(avg(application_credit_ratio) FILTER (days_decision >= -720), 'nan')
        AS prev_last24m_application_credit_ratio_mean,
    min(days_decision) FILTER (days_decision >= -720) AS prev_last24m_days_decision_min,
    avg(days_decision) FILTER (days_decision >= -720) AS prev_last24m_days_decision_mean,
    min(days_last_due_1st_version) FILTER (days_decision >= -720) AS prev_last24m_days_last_due_1st_version_min,
    max(days_last_due_1st_version) FILTER (days_decision >= -720) AS prev_last24m_days_last_due_1st_version_max,
    avg(days_last_due_1st_version) FILTER (days_decision >= -720) AS prev_last24m_days_last_due_1st_version_mean,
    avg(if(name_contract_type = 'Cash loans', 1, 0)) FILTER (days_decision >= -720)
        AS prev_last24m_name_contract_type_cash_loans_mean,
    avg(if(name_contract_type = 'Consumer loans', 1, 0)) FILTER (days_decision >= -720)
        AS prev_last24m_name_contract_type_consumer_loans_mean,
    avg(if(name_contract_type = 'Revolving loans', 1, 0)) FILTER (days_decision >= -720)
        AS prev_last24m_name_contract_type_revolving_loans_mean,
    max(simple_interests) FILTER (days_decision >= -720) AS prev_last24m_simple_interests_max,
    nullif(avg(simple_interests) FILTER (days_decision >= -720), 'nan') AS prev_last24m_simple_interests_mean
FROM $dated_applications
GROUP BY sk_id_curr
