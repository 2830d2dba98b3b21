-- Latest card balances per applicant.
SELECT
    sk_id_curr,
    avg(amt_balance) AS cc_last_amt_balance_mean,
    max(amt_balance) AS cc_last_amt_balance_max
FROM $latest_statements
GROUP BY sk_id_curr
