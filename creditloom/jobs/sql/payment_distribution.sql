-- Centre, spread and shape of payment amounts per applicant.
SELECT
    sk_id_curr,
    count(x) AS amt_payment_count,
    sum(coalesce(x, 0)) AS amt_payment_sum,
    avg(x) AS amt_payment_mean,
    min(x) AS amt_payment_min,
    max(x) AS amt_payment_max,
    stddev_samp(x) AS amt_payment_std,
    median(x) AS amt_payment_median,
    if(count(x) = count(*), quantile_cont(x, 0.75) - quantile_cont(x, 0.25), NULL) AS amt_payment_iqr,
    if(count(x) = count(*) AND min(x) < max(x), avg(deviation ** 3) / avg(deviation ** 2) ** 1.5, NULL) AS amt_payment_skew,
    if(count(x) = count(*) AND min(x) < max(x), avg(deviation ** 4) / avg(deviation ** 2) ** 2 - 3, NULL) AS amt_payment_kurt
FROM (SELECT sk_id_curr, amt_payment AS x, x - avg(x) OVER (PARTITION BY sk_id_curr) AS deviation FROM installments_payments)
GROUP BY sk_id_curr
