-- Loans ever paid late per applicant.
SELECT
    sk_id_curr,
    min(application_credit_diff) FILTER (late) AS prev_late_application_credit_diff_min,
    min(days_decision) FILTER (late) AS prev_late_days_decision_min,
    max(days_decision) FILTER (late) AS prev_late_days_decision_max,
    avg(days_decision) FILTER (late) AS prev_late_days_decision_mean,
    min(days_last_due_1st_version) FILTER (late) AS prev_late_days_last_due_1st_version_min,
    max(days_last_due_1st_version) FILTER (late) AS prev_late_days_last_due_1st_version_max,
    avg(days_last_due_1st_version) FILTER (late) AS prev_late_days_last_due_1st_version_mean,
    avg(if(name_contract_type = 'Cash loans', 1, 0)) FILTER (late) AS prev_late_name_contract_type_cash_loans_mean,
    avg(if(name_contract_type = 'Consumer loans', 1, 0)) FILTER (late)
        AS prev_late_name_contract_type_consumer_loans_mean,
    avg(if(name_contract_type = 'Revolving loans', 1, 0)) FILTER (late)
        AS prev_late_name_contract_type_revolving_loans_mean
FROM (
    SELECT *, sk_id_prev IN (SELECT sk_id_prev FROM installments_payments WHERE days_entry_payment > days_instalment) AS late
    FROM $dated_applications
)
GROUP BY sk_id_curr
