-- Runs of consecutive late payments per applicant. A run is known by the number of newer punctual rows.
SELECT
    sk_id_curr,
    CAST(sum(all_rows) AS BIGINT) AS payments,
    count(*) FILTER (late_rows > 0) AS late_runs,
    max(late_rows) AS longest_late_run,
    max(if(run = 0, late_rows, 0)) AS current_late_run
FROM (
    SELECT sk_id_curr, run, count(*) AS all_rows, count(*) FILTER (dpd > 0) AS late_rows
    FROM (SELECT *, sum(if(dpd > 0, 0, 1)) OVER (PARTITION BY sk_id_curr ORDER BY recency) AS run FROM $ranked_payments)
    GROUP BY sk_id_curr, run
)
GROUP BY sk_id_curr
