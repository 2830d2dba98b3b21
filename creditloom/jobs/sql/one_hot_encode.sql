-- The 0/1 indicators of each earlier application: per column, the sorted values and then null.
WITH cells AS (
    SELECT sk_id_prev, unnest(range(8)) AS place, unnest([
        name_contract_status, name_contract_type, channel_type, name_type_suite, name_yield_group,
        product_combination, name_product_type, name_client_type
    ]) AS value
    FROM previous_application
), vocabulary AS (
    SELECT place, value AS marked FROM cells UNION SELECT place, NULL FROM cells
)
SELECT sk_id_prev, list(if(value IS NOT DISTINCT FROM marked, 1, 0) ORDER BY place, marked NULLS LAST) AS indicators
FROM cells JOIN vocabulary USING (place)
GROUP BY sk_id_prev
