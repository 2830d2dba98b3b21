-- One row per applicant and text column.
SELECT sk_id_curr, target, column_name, category
FROM $applicants
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    name_contract_type, code_gender, flag_own_car, name_type_suite, name_income_type, name_education_type,
    name_family_status, name_housing_type, occupation_type, organization_type, weekday_appr_process_start,
    wallsmaterial_mode, flag_own_realty, housetype_mode, fondkapremont_mode, emergencystate_mode
))
