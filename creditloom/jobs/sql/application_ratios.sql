-- Affordability and tenure ratios per applicant.
SELECT
    sk_id_curr,
    nullif(amt_credit / amt_annuity, 'nan') AS credit_to_annuity_ratio,
    nullif(amt_credit / amt_goods_price, 'nan') AS credit_to_goods_ratio,
    nullif(amt_annuity / amt_income_total, 'nan') AS annuity_to_income_ratio,
    nullif(amt_credit / amt_income_total, 'nan') AS credit_to_income_ratio,
    nullif(amt_income_total / days_employed, 'nan') AS income_to_employed_ratio,
    nullif(amt_income_total / days_birth, 'nan') AS income_to_birth_ratio,
    nullif(days_employed / days_birth, 'nan') AS employed_to_birth_ratio,
    nullif(days_id_publish / days_birth, 'nan') AS id_to_birth_ratio,
    nullif(own_car_age / days_birth, 'nan') AS car_to_birth_ratio,
    nullif(own_car_age / days_employed, 'nan') AS car_to_employed_ratio,
    nullif(days_last_phone_change / days_birth, 'nan') AS phone_to_birth_ratio
FROM $applicants
