-- The latest month of each point-of-sale or cash loan.
SELECT *
FROM pos_cash_balance
QUALIFY 1 = row_number() OVER (
    PARTITION BY sk_id_curr, sk_id_prev
    ORDER BY months_balance DESC, sk_dpd DESC NULLS LAST, name_contract_status DESC NULLS LAST,
        cnt_instalment DESC NULLS LAST, cnt_instalment_future DESC NULLS LAST, sk_dpd_def DESC NULLS LAST
)
