-- Status shares and span of months per bureau loan.
SELECT
    sk_id_bureau,
    avg(if(status = '0', 1, 0)) AS status_0,
    avg(if(status = '1', 1, 0)) AS status_1,
    avg(if(status = '2', 1, 0)) AS status_2,
    avg(if(status = '3', 1, 0)) AS status_3,
    avg(if(status = '4', 1, 0)) AS status_4,
    avg(if(status = '5', 1, 0)) AS status_5,
    avg(if(status = 'C', 1, 0)) AS status_c,
    avg(if(status = 'X', 1, 0)) AS status_x,
    min(months_balance) AS months_balance_min,
    max(months_balance) AS months_balance_max,
    avg(months_balance) AS months_balance_mean,
    count(*) AS months_balance_size
FROM bureau_balance
GROUP BY sk_id_bureau
