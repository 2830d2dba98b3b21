-- Each earlier application's credit beside that of its product and channel.
SELECT sk_id_prev, product_combination, channel_type, amt_credit, COLUMNS('^product_credit_')
FROM previous_application
LEFT JOIN (
    SELECT
        product_combination,
        channel_type,
        avg(amt_credit) AS product_credit_mean,
        median(amt_credit) AS product_credit_median,
        stddev_samp(amt_credit) AS product_credit_std,
        coalesce(sum(amt_credit), 0) AS product_credit_sum
    FROM previous_application
    GROUP BY product_combination, channel_type
) USING (product_combination, channel_type)
