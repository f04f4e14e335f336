SELECT psp, count(success) AS n, count(*) FILTER (success = 1) AS n_success, count(DISTINCT success)::INT AS n_classes,
       n >= 50 AND n_classes = 2 AS trainable
FROM provider_fees LEFT JOIN valid_attempts USING (psp) GROUP BY psp
