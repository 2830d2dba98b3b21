-- Applicants with the centre, spread and shape of their bureau credit amounts.
SELECT *
FROM (SELECT sk_id_curr FROM $applicants)
LEFT JOIN (
    SELECT
        sk_id_curr,
        count(x) AS amt_credit_sum_count,
        median(x) AS amt_credit_sum_median,
        if(count(x) = count(*), quantile_cont(x, 0.75) - quantile_cont(x, 0.25), NULL) AS amt_credit_sum_iqr,
        CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0
            ELSE avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 * sqrt(count(x) * (count(x) - 1)) / (count(x) - 2)
        END AS amt_credit_sum_skew,
        if(count(x) = count(*) AND min(x) < max(x), avg(deviation ** 4) / avg(deviation ** 2) ** 2 - 3, NULL)
            AS amt_credit_sum_kurt
    FROM (SELECT sk_id_curr, amt_credit_sum AS x, x - avg(x) OVER (PARTITION BY sk_id_curr) AS deviation FROM bureau)
    GROUP BY sk_id_curr
) USING (sk_id_curr)
