-- Orphans, repeated rows and restated months per history table.
WITH known AS (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)
SELECT * FROM (
    SELECT 'bureau', 'unknown_applicant', count(*), count(*) FILTER (sk_id_curr NOT IN (FROM known))
    FROM bureau
    UNION ALL
    SELECT 'previous_application', 'unknown_applicant', count(*), count(*) FILTER (sk_id_curr NOT IN (FROM known))
    FROM previous_application
    UNION ALL
    SELECT 'installments_payments', 'unknown_applicant', count(*), count(*) FILTER (sk_id_curr NOT IN (FROM known))
    FROM installments_payments
    UNION ALL
    SELECT 'pos_cash_balance', 'unknown_applicant', count(*), count(*) FILTER (sk_id_curr NOT IN (FROM known))
    FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', 'unknown_applicant', count(*), count(*) FILTER (sk_id_curr NOT IN (FROM known))
    FROM credit_card_balance
    UNION ALL
    SELECT 'bureau_balance', 'unknown_loan', count(*),
        count(*) FILTER (sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau))
    FROM bureau_balance
    UNION ALL
    SELECT 'bureau_balance', 'repeated_row', count(*), count(*) - count(DISTINCT t) FROM bureau_balance AS t
    UNION ALL
    SELECT 'bureau_balance', 'restated_month', count(*),
        count(DISTINCT t) - count(DISTINCT (sk_id_bureau, months_balance))
    FROM bureau_balance AS t
    UNION ALL
    SELECT 'installments_payments', 'unknown_loan', count(*),
        count(*) FILTER (sk_id_prev NOT IN (SELECT sk_id_prev FROM previous_application))
    FROM installments_payments
    UNION ALL
    SELECT 'installments_payments', 'repeated_row', count(*), count(*) - count(DISTINCT t) FROM installments_payments AS t
    UNION ALL
    SELECT 'pos_cash_balance', 'unknown_loan', count(*),
        count(*) FILTER (sk_id_prev NOT IN (SELECT sk_id_prev FROM previous_application))
    FROM pos_cash_balance
    UNION ALL
    SELECT 'pos_cash_balance', 'repeated_row', count(*), count(*) - count(DISTINCT t) FROM pos_cash_balance AS t
    UNION ALL
    SELECT 'pos_cash_balance', 'restated_month', count(*),
        count(DISTINCT t) - count(DISTINCT (sk_id_prev, months_balance))
    FROM pos_cash_balance AS t
    UNION ALL
    SELECT 'credit_card_balance', 'unknown_loan', count(*),
        count(*) FILTER (sk_id_prev NOT IN (SELECT sk_id_prev FROM previous_application))
    FROM credit_card_balance
    UNION ALL
    SELECT 'credit_card_balance', 'repeated_row', count(*), count(*) - count(DISTINCT t) FROM credit_card_balance AS t
    UNION ALL
    SELECT 'credit_card_balance', 'restated_month', count(*),
        count(DISTINCT t) - count(DISTINCT (sk_id_prev, months_balance))
    FROM credit_card_balance AS t
) AS findings (table_name, check_name, row_count, violations)
