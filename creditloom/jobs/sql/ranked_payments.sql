-- Payments with their measures, numbered from each applicant's newest.
SELECT *, CAST(row_number() OVER newest_first AS INTEGER) AS recency, first(sk_id_prev) OVER newest_first AS latest_loan
FROM $installment_metrics
WINDOW newest_first AS (
    PARTITION BY sk_id_curr
    ORDER BY days_instalment DESC NULLS LAST, sk_id_prev DESC, num_instalment_number DESC,
        days_entry_payment DESC NULLS LAST, amt_payment DESC NULLS LAST, amt_instalment DESC NULLS LAST
)
