WITH levels AS (
  SELECT success, unnest(['psp', 'country', 'card', 'secured_3d', 'hour', 'day_of_week', 'is_weekend']) AS dimension,
         unnest([psp, country, card, secured_3d::VARCHAR, hour(tmsp)::VARCHAR, dayname(tmsp),
                 if(isodow(tmsp) >= 6, '1', '0')]) AS level
  FROM valid_attempts
), rates AS (
  SELECT dimension, level, count(*) AS n, sum(success)::BIGINT AS n_success, n_success / n AS rate
  FROM levels GROUP BY dimension, level
)
SELECT *, (rank() OVER (PARTITION BY dimension ORDER BY rate DESC))::INT AS rate_rank FROM rates
