-- Bureau loans with their derived and monthly measures.
SELECT
    *,
    CAST(days_credit_enddate AS BIGINT) - days_credit AS credit_duration,
    CAST(days_credit_enddate AS BIGINT) - days_enddate_fact AS enddate_dif,
    nullif(amt_credit_sum / amt_credit_sum_debt, 'nan') AS debt_percentage,
    amt_credit_sum - amt_credit_sum_debt AS debt_credit_diff,
    nullif(amt_credit_sum / amt_annuity, 'nan') AS credit_to_annuity_ratio,
    status_1 + status_2 + status_3 + status_4 + status_5 AS status_12345
FROM bureau LEFT JOIN $bureau_balance_rollup USING (sk_id_bureau)
