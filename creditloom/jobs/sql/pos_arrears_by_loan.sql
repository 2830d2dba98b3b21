-- Days past due per loan, and then over each applicant's loans.
SELECT
    sk_id_curr,
    avg(worst) AS loan_sk_dpd_max_mean,
    avg(usual) AS loan_sk_dpd_mean_mean,
    max(usual) AS loan_sk_dpd_mean_max,
    avg(months) AS loan_sk_dpd_size_mean
FROM (
    SELECT sk_id_curr, max(sk_dpd) AS worst, avg(sk_dpd) AS usual, count(*) AS months
    FROM pos_cash_balance
    GROUP BY sk_id_curr, sk_id_prev
)
GROUP BY sk_id_curr
