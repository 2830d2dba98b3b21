-- Payment statistics per loan.
SELECT
    sk_id_prev,
    min(amt_payment) AS pay_amt_payment_min,
    max(amt_payment) AS pay_amt_payment_max,
    avg(amt_payment) AS pay_amt_payment_mean,
    sum(coalesce(amt_payment, 0)) AS pay_amt_payment_sum,
    var_samp(amt_payment) AS pay_amt_payment_var,
    count(*) AS pay_amt_payment_size,
    max(amt_instalment) AS pay_amt_instalment_max,
    sum(coalesce(amt_instalment, 0)) AS pay_amt_instalment_sum,
    min(days_entry_payment) AS pay_days_entry_payment_min,
    max(days_entry_payment) AS pay_days_entry_payment_max,
    count(DISTINCT days_entry_payment) AS pay_days_entry_payment_nunique,
    count(DISTINCT num_instalment_number) AS pay_num_instalment_number_nunique
FROM installments_payments
GROUP BY sk_id_prev
