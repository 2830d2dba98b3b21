-- Completion measures per loan, totalled per applicant.
SELECT
    sk_id_curr,
    sum(completed) AS pos_loan_completed_mean,
    count(*) FILTER (completed > 0 AND terms[1] > terms[-1]) AS pos_completed_before_mean,
    CAST(sum(coalesce(remaining[-1], 0)) AS BIGINT) AS pos_remaining_instalments,
    nullif(sum(coalesce(nullif(remaining[-1] / terms[-1], 'nan'), 0)), 'nan') AS pos_remaining_instalments_ratio
FROM (
    SELECT
        sk_id_curr,
        avg(if(name_contract_status = 'Completed', 1, 0)) AS completed,
        list(cnt_instalment ORDER BY months_balance, cnt_instalment) FILTER (cnt_instalment IS NOT NULL) AS terms,
        list(cnt_instalment_future ORDER BY months_balance, cnt_instalment_future)
            FILTER (cnt_instalment_future IS NOT NULL) AS remaining
    FROM pos_cash_balance
    GROUP BY sk_id_curr, sk_id_prev
)
GROUP BY sk_id_curr
