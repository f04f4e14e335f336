WITH numbered AS (
  SELECT unnest(range(16))::INT AS bin, min(diff) - if(min(diff) = max(diff), 0.5, 0) AS low,
         if(min(diff) = max(diff), 1, max(diff) - min(diff)) / 16 AS width
  FROM paired_profit HAVING count(*) > 0
), bins AS (
  SELECT bin, low + bin * width AS lo, low + (bin + 1) * width AS hi FROM numbered
)
SELECT bin, lo, hi, count(diff) AS n_sessions
FROM bins LEFT JOIN paired_profit ON diff >= lo AND diff < hi + (bin = 15)::INT GROUP BY ALL
