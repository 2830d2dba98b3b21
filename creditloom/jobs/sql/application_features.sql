-- The numeric table of application features.
WITH coded AS (
    SELECT
        sk_id_curr,
        max(code) FILTER (cell.column_name = 'name_contract_type') AS name_contract_type,
        max(code) FILTER (cell.column_name = 'code_gender') AS code_gender,
        max(code) FILTER (cell.column_name = 'flag_own_car') AS flag_own_car,
        max(code) FILTER (cell.column_name = 'name_type_suite') AS name_type_suite,
        max(code) FILTER (cell.column_name = 'name_income_type') AS name_income_type,
        max(code) FILTER (cell.column_name = 'name_education_type') AS name_education_type,
        max(code) FILTER (cell.column_name = 'name_family_status') AS name_family_status,
        max(code) FILTER (cell.column_name = 'name_housing_type') AS name_housing_type,
        max(code) FILTER (cell.column_name = 'occupation_type') AS occupation_type,
        max(code) FILTER (cell.column_name = 'organization_type') AS organization_type,
        max(code) FILTER (cell.column_name = 'weekday_appr_process_start') AS weekday_appr_process_start,
        max(code) FILTER (cell.column_name = 'wallsmaterial_mode') AS wallsmaterial_mode
    FROM $applicant_categories AS cell
    JOIN $application_label_codes AS entry
        ON cell.column_name = entry.column_name AND cell.category IS NOT DISTINCT FROM entry.category
    GROUP BY sk_id_curr
)
SELECT
    sk_id_curr, target, coded.* EXCLUDE (sk_id_curr),
    amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_birth, days_employed, days_id_publish,
    days_last_phone_change, own_car_age, ext_source_1, ext_source_2, ext_source_3, flag_document_3, flag_document_8,
    flag_document_18,
    documents.* EXCLUDE (sk_id_curr), scores.* EXCLUDE (sk_id_curr), ratios.* EXCLUDE (sk_id_curr),
    peers.* EXCLUDE (sk_id_curr, age_range)
FROM $applicants AS people
JOIN coded USING (sk_id_curr)
JOIN $application_documents_age AS documents USING (sk_id_curr)
JOIN $application_external_scores AS scores USING (sk_id_curr)
JOIN $application_ratios AS ratios USING (sk_id_curr)
JOIN $application_peer_stats AS peers USING (sk_id_curr)
