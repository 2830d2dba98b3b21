-- Slopes over each applicant's latest payments.
SELECT
    sk_id_curr,
    max(dpd_slope) FILTER (span = 12) AS "12_trend_dpd",
    max(paid_over_amount_slope) FILTER (span = 12) AS "12_trend_paid_over_amount",
    max(dpd_slope) FILTER (span = 24) AS "24_trend_dpd",
    max(paid_over_amount_slope) FILTER (span = 24) AS "24_trend_paid_over_amount",
    max(dpd_slope) FILTER (span = 60) AS "60_trend_dpd",
    max(paid_over_amount_slope) FILTER (span = 60) AS "60_trend_paid_over_amount",
    max(dpd_slope) FILTER (span = 120) AS "120_trend_dpd",
    max(paid_over_amount_slope) FILTER (span = 120) AS "120_trend_paid_over_amount"
FROM (
    SELECT
        sk_id_curr,
        span,
        CASE WHEN count(dpd) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(dpd, recency) END AS dpd_slope,
        CASE WHEN count(paid_over_amount) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(paid_over_amount, recency) END AS paid_over_amount_slope
    FROM (SELECT *, unnest([12, 24, 60, 120]) AS span FROM $ranked_payments)
    WHERE recency <= span
    GROUP BY sk_id_curr, span
)
GROUP BY sk_id_curr
