SELECT psp, count(*) AS n, avg(amount) AS avg_amount, avg(secured_3d) AS secured_share,
       (rank() OVER (ORDER BY avg(amount) DESC))::INT AS amount_rank,
       (rank() OVER (ORDER BY avg(secured_3d) DESC))::INT AS secured_rank
FROM valid_attempts GROUP BY psp
