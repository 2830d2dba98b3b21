-- The newest report of every bureau loan, and where it came from.
SELECT
    * EXCLUDE (line_id, verdict),
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM bureau) THEN 'updated'
        ELSE 'inserted'
    END AS origin
FROM (SELECT * FROM bureau UNION ALL BY NAME SELECT * FROM $bureau_csv_load WHERE verdict = 'ok')
QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY days_credit_update DESC NULLS LAST, line_id DESC NULLS LAST) = 1
