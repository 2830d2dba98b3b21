-- Headcount and default rate per combination of histories.
SELECT
    has_bureau, has_previous, has_pos, has_payments, has_card,
    count(target) AS labelled,
    count(*) - count(target) AS unlabelled,
    count(*) FILTER (target = 1) AS defaults,
    avg(target) AS default_rate
FROM (
    SELECT
        target,
        sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_bureau,
        sk_id_curr IN (SELECT sk_id_curr FROM previous_application) AS has_previous,
        sk_id_curr IN (SELECT sk_id_curr FROM pos_cash_balance) AS has_pos,
        sk_id_curr IN (SELECT sk_id_curr FROM installments_payments) AS has_payments,
        sk_id_curr IN (SELECT sk_id_curr FROM credit_card_balance) AS has_card
    FROM $applicants
)
GROUP BY ALL
