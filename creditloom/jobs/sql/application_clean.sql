-- The inputs of valid applications that features use.
SELECT
    sk_id_curr, target, name_contract_type, code_gender, flag_own_car, name_type_suite, name_income_type,
    name_education_type, name_family_status, name_housing_type, occupation_type, organization_type,
    weekday_appr_process_start, amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_birth,
    days_employed, days_id_publish, days_last_phone_change, own_car_age, ext_source_1, ext_source_2, ext_source_3,
    flag_document_2, flag_document_3, flag_document_4, flag_document_5, flag_document_6, flag_document_7,
    flag_document_8, flag_document_9, flag_document_10, flag_document_11, flag_document_12, flag_document_13,
    flag_document_14, flag_document_15, flag_document_16, flag_document_17, flag_document_18, flag_document_19,
    flag_document_20, flag_document_21, wallsmaterial_mode
FROM $applicants
