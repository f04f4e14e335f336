-- Quartiles of whole cents are multiples of a quarter, so doubles hold them and their fences exactly.
WITH cents AS (
  SELECT success, (amount * 100)::BIGINT::DOUBLE AS c FROM valid_attempts
), boxes AS (
  SELECT success, quantile_cont(c, 0.25) AS a, quantile_cont(c, 0.5) AS m, quantile_cont(c, 0.75) AS b
  FROM cents GROUP BY success
)
SELECT success, count(*) AS n, a / 100 AS q1, m / 100 AS median_amount, b / 100 AS q3,
       least(a, min(c) FILTER (c >= a - 1.5 * (b - a))) / 100 AS whisker_lo,
       greatest(b, max(c) FILTER (c <= b + 1.5 * (b - a))) / 100 AS whisker_hi,
       count(*) FILTER (c < a - 1.5 * (b - a) OR c > b + 1.5 * (b - a)) AS n_outliers
FROM cents JOIN boxes USING (success) GROUP BY success, a, m, b
