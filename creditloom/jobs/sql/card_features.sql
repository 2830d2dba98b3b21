-- All card features.
SELECT *
FROM $card_overall
JOIN $card_last_balance USING (sk_id_curr)
JOIN $card_recent USING (sk_id_curr)
