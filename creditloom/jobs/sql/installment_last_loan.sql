-- The payments of each applicant's latest loan.
SELECT
    sk_id_curr,
    CAST(sum(coalesce(dpd, 0)) AS BIGINT) AS last_loan_dpd_sum,
    avg(dpd) AS last_loan_dpd_mean,
    max(dpd) AS last_loan_dpd_max,
    stddev_samp(dpd) AS last_loan_dpd_std,
    count(late_payment) AS last_loan_late_payment_count,
    avg(late_payment) AS last_loan_late_payment_mean,
    sum(coalesce(paid_over_amount, 0)) AS last_loan_paid_over_amount_sum,
    avg(paid_over_amount) AS last_loan_paid_over_amount_mean,
    max(paid_over_amount) AS last_loan_paid_over_amount_max,
    min(paid_over_amount) AS last_loan_paid_over_amount_min,
    stddev_samp(paid_over_amount) AS last_loan_paid_over_amount_std,
    count(paid_over) AS last_loan_paid_over_count,
    avg(paid_over) AS last_loan_paid_over_mean
FROM $ranked_payments
WHERE sk_id_prev = latest_loan
GROUP BY sk_id_curr
