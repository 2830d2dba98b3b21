-- The stored feature matrix, without the shares that depend on the values found.
SELECT *
FROM $application_features
LEFT JOIN $all_bureau_features USING (sk_id_curr)
LEFT JOIN $all_previous_features USING (sk_id_curr)
LEFT JOIN $pos_features USING (sk_id_curr)
LEFT JOIN $all_installment_features USING (sk_id_curr)
LEFT JOIN $card_features USING (sk_id_curr)
LEFT JOIN $cross_table_ratios USING (sk_id_curr)
