-- The latest known maximum overdue amount per applicant.
SELECT sk_id_curr, amt_credit_max_overdue
FROM bureau
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr ORDER BY amt_credit_max_overdue IS NULL, days_credit DESC NULLS FIRST, sk_id_bureau DESC
) = 1
