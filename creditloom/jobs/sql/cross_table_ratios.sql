-- History against the current application per applicant.
SELECT
    sk_id_curr,
    nullif(bureau_amt_credit_sum_mean / amt_income_total, 'nan') AS bureau_income_credit_ratio,
    nullif(bureau_active_amt_credit_sum_sum / amt_income_total, 'nan') AS bureau_active_credit_to_income_ratio,
    nullif(approved_amt_credit_min / amt_credit, 'nan') AS current_to_approved_credit_min_ratio,
    nullif(approved_amt_credit_max / amt_credit, 'nan') AS current_to_approved_credit_max_ratio,
    nullif(approved_amt_credit_mean / amt_credit, 'nan') AS current_to_approved_credit_mean_ratio,
    nullif(approved_amt_annuity_max / amt_annuity, 'nan') AS current_to_approved_annuity_max_ratio,
    nullif(approved_amt_annuity_mean / amt_annuity, 'nan') AS current_to_approved_annuity_mean_ratio,
    nullif(ins_amt_payment_min / amt_annuity, 'nan') AS payment_min_to_annuity_ratio,
    nullif(ins_amt_payment_max / amt_annuity, 'nan') AS payment_max_to_annuity_ratio,
    nullif(ins_amt_payment_mean / amt_annuity, 'nan') AS payment_mean_to_annuity_ratio,
    nullif(approved_credit_to_annuity_ratio_max / (amt_credit / amt_annuity), 'nan')
        AS cta_credit_to_annuity_max_ratio,
    nullif(approved_credit_to_annuity_ratio_mean / (amt_credit / amt_annuity), 'nan')
        AS cta_credit_to_annuity_mean_ratio,
    nullif(approved_days_decision_mean / days_birth, 'nan') AS days_decision_mean_to_birth,
    nullif(bureau_days_credit_mean / days_birth, 'nan') AS days_credit_mean_to_birth,
    nullif(approved_days_decision_mean / days_employed, 'nan') AS days_decision_mean_to_employed,
    nullif(bureau_days_credit_mean / days_employed, 'nan') AS days_credit_mean_to_employed
FROM $applicants
LEFT JOIN $bureau_overall USING (sk_id_curr)
LEFT JOIN $bureau_by_status USING (sk_id_curr)
LEFT JOIN $previous_approved USING (sk_id_curr)
LEFT JOIN $installment_overall USING (sk_id_curr)
