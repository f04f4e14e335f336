WITH cents AS (
  SELECT (amount * 100)::BIGINT AS c FROM payment_attempts WHERE amount IS NOT NULL
), bins AS (
  SELECT unnest(range(50))::INT AS bin, min(c) - if(min(c) = max(c), 50, 0) AS low,
         if(min(c) = max(c), 100, max(c) - min(c)) AS span
  FROM cents HAVING count(*) > 0
)
SELECT bin, (low + span * bin / 50) / 100 AS lo, (low + span * (bin + 1) / 50) / 100 AS hi, count(c) AS n
FROM bins LEFT JOIN cents ON 50 * c >= 50 * low + span * bin AND 50 * c < 50 * low + span * (bin + 1) + (bin = 49)::INT
GROUP BY ALL
