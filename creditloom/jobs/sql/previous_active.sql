-- Running loans per applicant.
SELECT
    sk_id_curr,
    max(amt_annuity) FILTER (is_open) AS prev_active_amt_annuity_max,
    sum(coalesce(amt_annuity, 0)) FILTER (is_open) AS prev_active_amt_annuity_sum,
    max(amt_application) FILTER (is_open) AS prev_active_amt_application_max,
    avg(amt_application) FILTER (is_open) AS prev_active_amt_application_mean,
    sum(coalesce(amt_credit, 0)) FILTER (is_open) AS prev_active_amt_credit_sum,
    max(amt_down_payment) FILTER (is_open) AS prev_active_amt_down_payment_max,
    avg(amt_down_payment) FILTER (is_open) AS prev_active_amt_down_payment_mean,
    sum(coalesce(amt_payment, 0)) FILTER (is_open) AS prev_active_amt_payment_sum,
    avg(cnt_payment) FILTER (is_open) AS prev_active_cnt_payment_mean,
    CAST(sum(coalesce(cnt_payment, 0)) FILTER (is_open) AS BIGINT) AS prev_active_cnt_payment_sum,
    min(days_decision) FILTER (is_open) AS prev_active_days_decision_min,
    avg(days_decision) FILTER (is_open) AS prev_active_days_decision_mean,
    min(days_last_due_1st_version) FILTER (is_open) AS prev_active_days_last_due_1st_version_min,
    max(days_last_due_1st_version) FILTER (is_open) AS prev_active_days_last_due_1st_version_max,
    avg(days_last_due_1st_version) FILTER (is_open) AS prev_active_days_last_due_1st_version_mean,
    max(instalment_payment_diff) FILTER (is_open) AS prev_active_instalment_payment_diff_max,
    avg(instalment_payment_diff) FILTER (is_open) AS prev_active_instalment_payment_diff_mean,
    max(remaining_debt) FILTER (is_open) AS prev_active_remaining_debt_max,
    avg(remaining_debt) FILTER (is_open) AS prev_active_remaining_debt_mean,
    sum(coalesce(remaining_debt, 0)) FILTER (is_open) AS prev_active_remaining_debt_sum,
    nullif(avg(repayment_ratio) FILTER (is_open), 'nan') AS prev_active_repayment_ratio_mean,
    nullif(avg(simple_interests) FILTER (is_open), 'nan') AS prev_active_simple_interests_mean,
    nullif(count(DISTINCT sk_id_prev) FILTER (is_open), 0) AS prev_active_sk_id_prev_nunique,
    nullif(prev_active_amt_payment_sum / prev_active_amt_credit_sum, 'nan') AS total_repayment_ratio
FROM (
    SELECT
        *,
        name_contract_status = 'Approved' AND days_last_due = 365243 AS is_open,
        amt_instalment - amt_payment AS instalment_payment_diff,
        amt_credit - amt_payment AS remaining_debt,
        nullif(amt_payment / amt_credit, 'nan') AS repayment_ratio
    FROM $priced_applications
    LEFT JOIN (
        SELECT sk_id_prev, sum(coalesce(amt_instalment, 0)) AS amt_instalment, sum(coalesce(amt_payment, 0)) AS amt_payment
        FROM installments_payments
        GROUP BY sk_id_prev
    ) USING (sk_id_prev)
)
GROUP BY sk_id_curr
