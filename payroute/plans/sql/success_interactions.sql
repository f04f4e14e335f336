WITH levels AS (
  SELECT psp, success, unnest(['secured_3d', 'card', 'country']) AS dimension,
         unnest([secured_3d::VARCHAR, card, country]) AS level
  FROM valid_attempts
)
SELECT psp, dimension, level, count(*) AS n, sum(success)::BIGINT AS n_success, avg(success) AS rate
FROM levels GROUP BY ALL
