-- Pricing and schedule measures per earlier application.
SELECT
    sk_id_prev, sk_id_curr, application_credit_diff, application_credit_ratio, credit_to_annuity_ratio,
    down_payment_to_credit, simple_interests, days_first_drawing, days_first_due, days_last_due_1st_version,
    days_last_due, days_termination, days_last_due_diff
FROM $dated_applications
