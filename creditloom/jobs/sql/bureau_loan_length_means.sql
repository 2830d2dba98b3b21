-- Per bureau loan, the means of all loans with as many monthly rows.
SELECT
    sk_id_bureau, sk_id_curr, months_balance_size,
    if(months_balance_size > 0, nullif(avg(amt_credit_max_overdue) OVER same_length, 'nan'), NULL) AS ll_amt_credit_max_overdue,
    if(months_balance_size > 0, nullif(avg(amt_credit_sum_overdue) OVER same_length, 'nan'), NULL) AS ll_amt_credit_sum_overdue,
    if(months_balance_size > 0, nullif(avg(amt_credit_sum) OVER same_length, 'nan'), NULL) AS ll_amt_credit_sum,
    if(months_balance_size > 0, nullif(avg(amt_credit_sum_debt) OVER same_length, 'nan'), NULL) AS ll_amt_credit_sum_debt,
    if(months_balance_size > 0, nullif(avg(debt_percentage) OVER same_length, 'nan'), NULL) AS ll_debt_percentage,
    if(months_balance_size > 0, nullif(avg(debt_credit_diff) OVER same_length, 'nan'), NULL) AS ll_debt_credit_diff,
    if(months_balance_size > 0, nullif(avg(status_0) OVER same_length, 'nan'), NULL) AS ll_status_0,
    if(months_balance_size > 0, nullif(avg(status_12345) OVER same_length, 'nan'), NULL) AS ll_status_12345
FROM $bureau_loans
WINDOW same_length AS (PARTITION BY months_balance_size)
