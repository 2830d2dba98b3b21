-- Rows per id among the first 30,000 rows of each input.
SELECT table_name, id, count(*) AS row_count
FROM (
    SELECT 'application_train', #1 FROM (FROM application_train ORDER BY ALL NULLS LAST LIMIT 30000)
    UNION ALL
    SELECT 'application_test', #1 FROM (FROM application_test ORDER BY ALL NULLS LAST LIMIT 30000)
    UNION ALL
    SELECT 'bureau', #1 FROM (FROM bureau ORDER BY ALL NULLS LAST LIMIT 30000)
    UNION ALL
    SELECT 'bureau_balance', #1 FROM (FROM bureau_balance ORDER BY ALL NULLS LAST LIMIT 30000)
    UNION ALL
    SELECT 'previous_application', #1 FROM (FROM previous_application ORDER BY ALL NULLS LAST LIMIT 30000)
    UNION ALL
    SELECT 'pos_cash_balance', #1 FROM (FROM pos_cash_balance ORDER BY ALL NULLS LAST LIMIT 30000)
    UNION ALL
    SELECT 'installments_payments', #1 FROM (FROM installments_payments ORDER BY ALL NULLS LAST LIMIT 30000)
    UNION ALL
    SELECT 'credit_card_balance', #1 FROM (FROM credit_card_balance ORDER BY ALL NULLS LAST LIMIT 30000)
) AS kept (table_name, id)
GROUP BY ALL
