-- The stored features of earlier applications, without the shares that depend on the values found.
SELECT *
FROM $previous_overall
JOIN $previous_active USING (sk_id_curr)
JOIN $previous_approved USING (sk_id_curr)
JOIN $previous_refused USING (sk_id_curr)
JOIN $previous_by_loan_type USING (sk_id_curr)
JOIN $previous_recent USING (sk_id_curr)
JOIN (
    SELECT
        sk_id_curr,
        avg(if(name_contract_status = 'Approved', 1, 0)) AS prev_name_contract_status_approved_mean,
        avg(if(name_contract_status = 'Refused', 1, 0)) AS prev_name_contract_status_refused_mean,
        avg(if(name_contract_type = 'Consumer loans', 1, 0)) AS prev_name_contract_type_consumer_loans_mean,
        avg(if(name_contract_type = 'Cash loans', 1, 0)) AS prev_name_contract_type_cash_loans_mean,
        avg(if(name_contract_type = 'Revolving loans', 1, 0)) AS prev_name_contract_type_revolving_loans_mean
    FROM previous_application
    GROUP BY sk_id_curr
) USING (sk_id_curr)
