-- Document count, kurtosis of the document flags and age band per applicant.
SELECT
    sk_id_curr,
    CAST(sum(coalesce(flag, 0)) AS BIGINT) AS document_count,
    CASE WHEN count(flag) < 4 THEN NULL WHEN min(flag) = max(flag) THEN 0 ELSE kurtosis(flag) END AS new_doc_kurt,
    age_range
FROM (SELECT sk_id_curr, age_range, unnest(list_value(*COLUMNS('^flag_document_'))) AS flag FROM $applicants)
GROUP BY sk_id_curr, age_range
