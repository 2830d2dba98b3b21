-- Delivered data lines with their 13 unquoted fields, or null where the shape is wrong.
SELECT
    line_id,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){13}') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM bureau_csv_lines
WHERE line_no > 1 AND line_text != ''
