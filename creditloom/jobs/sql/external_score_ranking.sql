-- Applicants numbered from the weakest second outside score up.
SELECT sk_id_curr, ext_source_2, row_number() OVER (ORDER BY ext_source_2 NULLS LAST, sk_id_curr) - 1 AS position
FROM $applicants
