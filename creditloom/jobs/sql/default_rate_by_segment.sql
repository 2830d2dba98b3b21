-- Headcount and default rate per category value and age band.
SELECT
    column_name,
    coalesce(value, '(missing)') AS category,
    count(target) AS labelled,
    count(*) - count(target) AS unlabelled,
    count(*) FILTER (target = 1) AS defaults,
    avg(target) AS default_rate
FROM (
    SELECT target, column_name, category AS value FROM $applicant_categories
    UNION ALL
    SELECT target, 'age_range', CAST(age_range AS VARCHAR) FROM $applicants
)
GROUP BY ALL
