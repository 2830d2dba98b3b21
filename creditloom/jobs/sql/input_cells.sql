-- One row per cell of the eight inputs, with its type and its value as text.
SELECT table_name, column_name, cell[1] AS data_type, cell[2] AS value
FROM (
    SELECT 'application_train', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM application_train) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'application_test', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM application_test) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'bureau', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM bureau) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'bureau_balance', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM bureau_balance) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'previous_application', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM previous_application) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'pos_cash_balance', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM pos_cash_balance) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'installments_payments', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM installments_payments) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'credit_card_balance', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM credit_card_balance) ON COLUMNS(*)
    )
) AS cells (table_name, column_name, cell)
