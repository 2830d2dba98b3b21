-- The verdict on every delivered line and, for a good one, its values.
SELECT
    line_id,
    verdict,
    if(verdict = 'ok', TRY_CAST(fields[1] AS BIGINT), NULL) AS sk_id_bureau,
    if(verdict = 'ok', TRY_CAST(fields[2] AS BIGINT), NULL) AS sk_id_curr,
    if(verdict = 'ok', nullif(fields[3], ''), NULL) AS credit_active,
    if(verdict = 'ok', nullif(fields[4], ''), NULL) AS credit_type,
    if(verdict = 'ok', TRY_CAST(fields[5] AS INTEGER), NULL) AS days_credit,
    if(verdict = 'ok', TRY_CAST(fields[6] AS INTEGER), NULL) AS days_credit_enddate,
    if(verdict = 'ok', TRY_CAST(fields[7] AS INTEGER), NULL) AS days_enddate_fact,
    if(verdict = 'ok', TRY_CAST(fields[8] AS INTEGER), NULL) AS days_credit_update,
    if(verdict = 'ok', TRY_CAST(fields[9] AS DOUBLE), NULL) AS amt_credit_sum,
    if(verdict = 'ok', TRY_CAST(fields[10] AS DOUBLE), NULL) AS amt_credit_sum_debt,
    if(verdict = 'ok', TRY_CAST(fields[11] AS DOUBLE), NULL) AS amt_credit_sum_overdue,
    if(verdict = 'ok', TRY_CAST(fields[12] AS DOUBLE), NULL) AS amt_credit_max_overdue,
    if(verdict = 'ok', TRY_CAST(fields[13] AS DOUBLE), NULL) AS amt_annuity
FROM (
    SELECT
        *,
        [f = '' OR regexp_full_match(f, '-?[0-9]+') AND TRY_CAST(f AS BIGINT) IS NOT NULL FOR f IN fields[1:2]]
        || [f = '' OR regexp_full_match(f, '-?[0-9]+') AND TRY_CAST(f AS INTEGER) IS NOT NULL FOR f IN fields[5:8]]
        || [f = '' OR regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(f AS DOUBLE)) IS TRUE FOR f IN fields[9:]]
            AS fits,
        CASE
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN list_contains(fits, false) THEN 'bad_number'
            WHEN '' IN (fields[1], fields[2]) THEN 'missing_id'
            ELSE 'ok'
        END AS verdict
    FROM $delivered_fields
)
