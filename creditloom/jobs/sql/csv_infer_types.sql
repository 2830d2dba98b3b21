-- Kinds of value and the inferred type per delivered field.
SELECT
    CAST(field_no AS INTEGER) AS field_no,
    CASE WHEN text_count > 0 THEN 'string' WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint' ELSE 'double' END
        AS inferred_type,
    empty_count, integer_count, decimal_count, text_count
FROM (
    SELECT
        field_no,
        count(*) FILTER (field = '') AS empty_count,
        count(*) FILTER (regexp_full_match(field, '-?[0-9]{1,18}')) AS integer_count,
        count(*) FILTER (regexp_full_match(field, '-?([0-9]{19,}|[0-9]+\.[0-9]+)')) AS decimal_count,
        count(field) - empty_count - integer_count - decimal_count AS text_count
    FROM range(1, 14) AS numbers (field_no)
    LEFT JOIN (SELECT unnest(range(1, 14)) AS field_no, unnest(fields) AS field FROM $delivered_fields) USING (field_no)
    GROUP BY field_no
)
