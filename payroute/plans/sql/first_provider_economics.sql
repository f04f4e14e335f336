SELECT psp AS first_psp, count(*) AS n_sessions, avg(outcome.success::INT) AS success_rate, avg(n_attempts) AS avg_attempts,
       avg(total_cost) AS avg_cost, avg(profit) AS avg_profit, sum(profit) AS total_profit
FROM logged_outcomes AS outcome JOIN session_attempts USING (purchase_group)
WHERE attempt_number = 1 AND profit IS NOT NULL GROUP BY psp
