-- First and last known term and status of each point-of-sale or cash loan.
SELECT
    sk_id_curr,
    sk_id_prev,
    first(term ORDER BY months_balance, term) FILTER (term IS NOT NULL) AS first_term,
    last(term ORDER BY months_balance, term) FILTER (term IS NOT NULL) AS last_term,
    first(status ORDER BY months_balance, status) FILTER (status IS NOT NULL) AS first_status,
    last(status ORDER BY months_balance, status) FILTER (status IS NOT NULL) AS last_status
FROM (SELECT *, cnt_instalment AS term, name_contract_status AS status FROM pos_cash_balance)
GROUP BY sk_id_curr, sk_id_prev
