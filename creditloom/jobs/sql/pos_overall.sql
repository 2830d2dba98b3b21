-- All point-of-sale and cash loan months per applicant.
SELECT
    sk_id_curr,
    avg(if(sk_dpd > 0, 1, 0)) AS pos_late_payment_mean,
    count(*) AS pos_months_balance_size,
    min(months_balance) AS pos_months_balance_min,
    max(months_balance) AS pos_months_balance_max,
    max(sk_dpd) AS pos_sk_dpd_max,
    avg(sk_dpd) AS pos_sk_dpd_mean,
    CAST(sum(coalesce(sk_dpd, 0)) AS BIGINT) AS pos_sk_dpd_sum,
    var_samp(sk_dpd) AS pos_sk_dpd_var,
    max(sk_dpd_def) AS pos_sk_dpd_def_max,
    avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
    CAST(sum(coalesce(sk_dpd_def, 0)) AS BIGINT) AS pos_sk_dpd_def_sum,
    count(DISTINCT sk_id_prev) AS pos_sk_id_prev_nunique,
    avg(if(name_contract_status = 'Active', 1, 0)) AS pos_name_contract_status_active_mean,
    avg(if(name_contract_status = 'Completed', 1, 0)) AS pos_name_contract_status_completed_mean,
    avg(if(name_contract_status = 'Canceled', 1, 0)) AS pos_name_contract_status_canceled_mean,
    avg(if(name_contract_status = 'Amortized debt', 1, 0)) AS pos_name_contract_status_amortized_debt_mean,
    avg(if(name_contract_status = 'XNA', 1, 0)) AS pos_name_contract_status_xna_mean
FROM pos_cash_balance
GROUP BY sk_id_curr
