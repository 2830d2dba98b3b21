-- Combinations of the three outside scores per applicant.
SELECT
    sk_id_curr,
    ext_source_1 * ext_source_2 * ext_source_3 AS ext_sources_prod,
    2 * ext_source_1 + ext_source_2 + 3 * ext_source_3 AS ext_sources_weighted,
    list_min(scores) AS ext_sources_min,
    list_max(scores) AS ext_sources_max,
    list_avg(scores) AS ext_sources_mean,
    list_median(scores) AS ext_sources_nanmedian,
    list_var_pop(scores) AS ext_sources_var
FROM (SELECT *, [ext_source_1, ext_source_2, ext_source_3] AS scores FROM $applicants)
