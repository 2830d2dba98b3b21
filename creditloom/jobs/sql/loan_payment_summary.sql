-- Earlier applications with the statistics of their payments.
SELECT *
FROM (SELECT sk_id_prev, sk_id_curr FROM previous_application) LEFT JOIN $payments_per_loan USING (sk_id_prev)
