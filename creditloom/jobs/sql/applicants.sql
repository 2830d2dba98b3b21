-- Valid applications, labelled or not, with placeholders as nulls and an age band.
SELECT
    * REPLACE (nullif(days_employed, 365243) AS days_employed, nullif(days_last_phone_change, 0) AS days_last_phone_change),
    CASE
        WHEN days_birth > -27 * 365 THEN 1
        WHEN days_birth > -40 * 365 THEN 2
        WHEN days_birth > -50 * 365 THEN 3
        WHEN days_birth > -65 * 365 THEN 4
        WHEN days_birth > -99 * 365 THEN 5
        ELSE 0
    END AS age_range
FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
WHERE amt_income_total < 20000000 AND code_gender IS DISTINCT FROM 'XNA'
