WITH paired AS (
  SELECT p.*, l.profit AS logged_profit
  FROM replayed_sessions AS p JOIN logged_outcomes AS l USING (purchase_group) WHERE l.profit IS NOT NULL
)
SELECT c_percent, count(profit) AS n_sessions, avg(success::INT) AS success_rate, avg(profit) AS avg_profit,
       avg(profit) - avg(logged_profit) AS delta_profit, coalesce(sum(profit), 0) AS total_profit
FROM (VALUES (0), (2), (4), (6), (8), (10)) AS levels(c_percent) LEFT JOIN paired USING (c_percent) GROUP BY c_percent
