-- Whole histories of the recently reported cards per applicant.
SELECT
    sk_id_curr,
    max(amt_balance) FILTER (last_month >= -12) AS ins_12m_amt_balance_max,
    avg(amt_balance) FILTER (last_month >= -12) AS ins_12m_amt_balance_mean,
    avg(cnt_drawings_atm_current) FILTER (last_month >= -12) AS ins_12m_cnt_drawings_atm_current_mean,
    max(limit_use) FILTER (last_month >= -12) AS ins_12m_limit_use_max,
    nullif(avg(limit_use) FILTER (last_month >= -12), 'nan') AS ins_12m_limit_use_mean,
    max(sk_dpd) FILTER (last_month >= -12) AS ins_12m_sk_dpd_max,
    CAST(sum(coalesce(sk_dpd, 0)) FILTER (last_month >= -12) AS BIGINT) AS ins_12m_sk_dpd_sum,
    max(amt_balance) FILTER (last_month >= -24) AS ins_24m_amt_balance_max,
    avg(amt_balance) FILTER (last_month >= -24) AS ins_24m_amt_balance_mean,
    avg(cnt_drawings_atm_current) FILTER (last_month >= -24) AS ins_24m_cnt_drawings_atm_current_mean,
    max(limit_use) FILTER (last_month >= -24) AS ins_24m_limit_use_max,
    nullif(avg(limit_use) FILTER (last_month >= -24), 'nan') AS ins_24m_limit_use_mean,
    max(sk_dpd) FILTER (last_month >= -24) AS ins_24m_sk_dpd_max,
    CAST(sum(coalesce(sk_dpd, 0)) FILTER (last_month >= -24) AS BIGINT) AS ins_24m_sk_dpd_sum,
    max(amt_balance) FILTER (last_month >= -48) AS ins_48m_amt_balance_max,
    avg(amt_balance) FILTER (last_month >= -48) AS ins_48m_amt_balance_mean,
    avg(cnt_drawings_atm_current) FILTER (last_month >= -48) AS ins_48m_cnt_drawings_atm_current_mean,
    max(limit_use) FILTER (last_month >= -48) AS ins_48m_limit_use_max,
    nullif(avg(limit_use) FILTER (last_month >= -48), 'nan') AS ins_48m_limit_use_mean,
    max(sk_dpd) FILTER (last_month >= -48) AS ins_48m_sk_dpd_max,
    CAST(sum(coalesce(sk_dpd, 0)) FILTER (last_month >= -48) AS BIGINT) AS ins_48m_sk_dpd_sum
FROM $card_months
GROUP BY sk_id_curr
