-- Amounts are in thousandths of a cent, which makes every edge a whole number.
WITH fine AS (
  SELECT (amount * 100)::BIGINT * 1000 AS a, success FROM valid_attempts
), extent AS (
  SELECT min(a) AS low, max(a) AS high, if(low < high, 0, if(low = 0, 100, abs(low) // 1000)) AS pad
  FROM fine HAVING count(*) > 0
), numbered AS (
  SELECT unnest(range(20))::INT AS bin, low - pad AS origin, (high - low + 2 * pad) // 20 AS width,
         (high - low) // 1000 AS slack
  FROM extent
), bins AS (
  SELECT bin, origin + bin * width - if(bin = 0, slack, 0) AS l, origin + (bin + 1) * width AS h FROM numbered
)
SELECT bin, l / 1e5 AS lo, h / 1e5 AS hi, (l + h) / 2e5 AS mid, count(a) AS n, avg(success) AS rate
FROM bins LEFT JOIN fine ON a > l AND a <= h GROUP BY ALL
