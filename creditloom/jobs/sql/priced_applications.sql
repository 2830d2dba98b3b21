-- Earlier applications with their pricing measures and the schedule as recorded.
SELECT
    *,
    amt_application - amt_credit AS application_credit_diff,
    nullif(amt_application / amt_credit, 'nan') AS application_credit_ratio,
    nullif(amt_credit / amt_annuity, 'nan') AS credit_to_annuity_ratio,
    nullif(amt_down_payment / amt_credit, 'nan') AS down_payment_to_credit,
    nullif((amt_annuity * cnt_payment / amt_credit - 1) / cnt_payment, 'nan') AS simple_interests,
    CAST(days_last_due_1st_version AS BIGINT) - days_last_due AS days_last_due_diff
FROM previous_application
