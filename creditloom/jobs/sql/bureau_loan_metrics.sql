-- Duration, debt and arrears measures per bureau loan.
SELECT
    sk_id_bureau, sk_id_curr, credit_duration, enddate_dif, debt_percentage, debt_credit_diff,
    credit_to_annuity_ratio, months_balance_mean, months_balance_size, status_0, status_12345
FROM $bureau_loans
