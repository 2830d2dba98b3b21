-- Count and share of every category value per applicant.
SELECT sk_id_curr, column_name, category, count(*) AS applications, count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS total FROM previous_application)
UNPIVOT (category FOR column_name IN (
    name_contract_status, name_contract_type, channel_type, name_type_suite, name_yield_group, product_combination,
    name_product_type, name_client_type
))
GROUP BY sk_id_curr, column_name, category
