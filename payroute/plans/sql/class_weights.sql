SELECT psp, success, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY psp) / (count(*) OVER (PARTITION BY psp) * count(*)) AS weight
FROM valid_attempts JOIN provider_fees USING (psp) GROUP BY psp, success
