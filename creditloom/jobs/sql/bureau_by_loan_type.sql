-- Bureau loans of five credit types per applicant.
SELECT
    sk_id_curr,
    max(amt_credit_max_overdue) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (credit_type = 'Consumer credit')
        AS bureau_consumer_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_amt_credit_sum_max,
    avg(amt_credit_sum) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_amt_credit_sum_mean,
    max(amt_credit_sum_debt) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_amt_credit_sum_debt_max,
    avg(amt_credit_sum_debt) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_amt_credit_sum_debt_mean,
    max(days_credit) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_days_credit_max,
    avg(days_credit) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_days_credit_mean,
    max(days_credit_enddate) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_days_credit_enddate_max,
    avg(debt_credit_diff) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_debt_credit_diff_mean,
    nullif(avg(debt_percentage) FILTER (credit_type = 'Consumer credit'), 'nan')
        AS bureau_consumer_debt_percentage_mean,
    max(amt_credit_max_overdue) FILTER (credit_type = 'Credit card') AS bureau_credit_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (credit_type = 'Credit card') AS bureau_credit_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (credit_type = 'Credit card') AS bureau_credit_amt_credit_sum_max,
    avg(amt_credit_sum) FILTER (credit_type = 'Credit card') AS bureau_credit_amt_credit_sum_mean,
    max(amt_credit_sum_debt) FILTER (credit_type = 'Credit card') AS bureau_credit_amt_credit_sum_debt_max,
    avg(amt_credit_sum_debt) FILTER (credit_type = 'Credit card') AS bureau_credit_amt_credit_sum_debt_mean,
    max(days_credit) FILTER (credit_type = 'Credit card') AS bureau_credit_days_credit_max,
    avg(days_credit) FILTER (credit_type = 'Credit card') AS bureau_credit_days_credit_mean,
    max(days_credit_enddate) FILTER (credit_type = 'Credit card') AS bureau_credit_days_credit_enddate_max,
    avg(debt_credit_diff) FILTER (credit_type = 'Credit card') AS bureau_credit_debt_credit_diff_mean,
    nullif(avg(debt_percentage) FILTER (credit_type = 'Credit card'), 'nan') AS bureau_credit_debt_percentage_mean,
    max(amt_credit_max_overdue) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_amt_credit_sum_max,
    avg(amt_credit_sum) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_amt_credit_sum_mean,
    max(amt_credit_sum_debt) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_amt_credit_sum_debt_max,
    avg(amt_credit_sum_debt) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_amt_credit_sum_debt_mean,
    max(days_credit) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_days_credit_max,
    avg(days_credit) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_days_credit_mean,
    max(days_credit_enddate) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_days_credit_enddate_max,
    avg(debt_credit_diff) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_debt_credit_diff_mean,
    nullif(avg(debt_percentage) FILTER (credit_type = 'Mortgage'), 'nan') AS bureau_mortgage_debt_percentage_mean,
    max(amt_credit_max_overdue) FILTER (credit_type = 'Car loan') AS bureau_car_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (credit_type = 'Car loan') AS bureau_car_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (credit_type = 'Car loan') AS bureau_car_amt_credit_sum_max,
    avg(amt_credit_sum) FILTER (credit_type = 'Car loan') AS bureau_car_amt_credit_sum_mean,
    max(amt_credit_sum_debt) FILTER (credit_type = 'Car loan') AS bureau_car_amt_credit_sum_debt_max,
    avg(amt_credit_sum_debt) FILTER (credit_type = 'Car loan') AS bureau_car_amt_credit_sum_debt_mean,
    max(days_credit) FILTER (credit_type = 'Car loan') AS bureau_car_days_credit_max,
    avg(days_credit) FILTER (credit_type = 'Car loan') AS bureau_car_days_credit_mean,
    max(days_credit_enddate) FILTER (credit_type = 'Car loan') AS bureau_car_days_credit_enddate_max,
    avg(debt_credit_diff) FILTER (credit_type = 'Car loan') AS bureau_car_debt_credit_diff_mean,
    nullif(avg(debt_percentage) FILTER (credit_type = 'Car loan'), 'nan') AS bureau_car_debt_percentage_mean,
    max(amt_credit_max_overdue) FILTER (credit_type = 'Microloan') AS bureau_microloan_amt_credit_max_overdue_max,
    avg(amt_credit_max_overdue) FILTER (credit_type = 'Microloan') AS bureau_microloan_amt_credit_max_overdue_mean,
    max(amt_credit_sum) FILTER (credit_type = 'Microloan') AS bureau_microloan_amt_credit_sum_max,
    avg(amt_credit_sum) FILTER (credit_type = 'Microloan') AS bureau_microloan_amt_credit_sum_mean,
    max(amt_credit_sum_debt) FILTER (credit_type = 'Microloan') AS bureau_microloan_amt_credit_sum_debt_max,
    avg(amt_credit_sum_debt) FILTER (credit_type = 'Microloan') AS bureau_microloan_amt_credit_sum_debt_mean,
    max(days_credit) FILTER (credit_type = 'Microloan') AS bureau_microloan_days_credit_max,
    avg(days_credit) FILTER (credit_type = 'Microloan') AS bureau_microloan_days_credit_mean,
    max(days_credit_enddate) FILTER (credit_type = 'Microloan') AS bureau_microloan_days_credit_enddate_max,
    avg(debt_credit_diff) FILTER (credit_type = 'Microloan') AS bureau_microloan_debt_credit_diff_mean,
    nullif(avg(debt_percentage) FILTER (credit_type = 'Microloan'), 'nan') AS bureau_microloan_debt_percentage_mean
FROM $bureau_loans
GROUP BY sk_id_curr
