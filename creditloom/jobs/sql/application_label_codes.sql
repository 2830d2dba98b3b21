-- The code of every category value, by first appearance among the applicants.
SELECT
    column_name,
    CAST(if(category IS NULL, -1, rank() OVER (PARTITION BY column_name, category IS NULL ORDER BY first_seen) - 1) AS INTEGER)
        AS code,
    category,
    applicants
FROM (
    SELECT column_name, category, min((target IS NULL, sk_id_curr)) AS first_seen, count(*) AS applicants
    FROM $applicant_categories
    GROUP BY ALL
)
