-- The AUC of each outside score per segment, from the rank sum of the non-defaults.
SELECT
    segment,
    score_name,
    count(score) FILTER (target = 1) AS defaults,
    count(score) FILTER (target = 0) AS non_defaults,
    (sum(mid_rank) FILTER (target = 0 AND score IS NOT NULL) - non_defaults * (non_defaults + 1) / 2)
        / nullif(defaults * non_defaults, 0) AS auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY segment, score_name ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY segment, score_name, score) - 1) / 2 AS mid_rank
    FROM (SELECT target, COLUMNS('^ext_source_'), unnest(['all', 'education:' || name_education_type]) AS segment FROM $applicants)
    UNPIVOT INCLUDE NULLS (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE target IS NOT NULL AND segment IS NOT NULL
)
GROUP BY segment, score_name
