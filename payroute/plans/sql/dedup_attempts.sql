SELECT min(tx_id) AS tx_id, tmsp, country, amount, success, psp, secured_3d, card,
       count(*) AS n_copies, count(DISTINCT tx_id) AS n_ids
FROM payment_attempts GROUP BY ALL
