-- Statistics of each applicant's peer group.
WITH people AS (
    SELECT
        *,
        list_avg([ext_source_1, ext_source_2, ext_source_3]) AS score,
        nullif(amt_credit / amt_annuity, 'nan') AS term
    FROM $applicants
), peers AS (
    SELECT
        organization_type, name_education_type, occupation_type, code_gender, age_range,
        median(score) AS group_ext_sources_median,
        stddev_samp(score) AS group_ext_sources_std,
        avg(amt_income_total) AS group_income_mean,
        stddev_samp(amt_income_total) AS group_income_std,
        nullif(avg(term), 'nan') AS group_credit_to_annuity_mean,
        nullif(stddev_samp(term), 'nan') AS group_credit_to_annuity_std,
        avg(amt_credit) AS group_credit_mean,
        avg(amt_annuity) AS group_annuity_mean,
        stddev_samp(amt_annuity) AS group_annuity_std
    FROM people
    GROUP BY ALL
)
SELECT sk_id_curr, age_range, COLUMNS('^group_')
FROM people LEFT JOIN peers USING (organization_type, name_education_type, occupation_type, code_gender, age_range)
