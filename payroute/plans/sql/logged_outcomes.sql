WITH totals AS (
  SELECT purchase_group, count(*) AS n_attempts, max(success) = 1 AS success,
         if(count(psp_order) = count(*), sum(if(success = 1, fee_success, fee_failure)), NULL) AS total_cost
  FROM attempts_until_first_success LEFT JOIN provider_fees USING (psp) GROUP BY purchase_group
)
SELECT *, if(success, 10, 0) - total_cost AS profit FROM totals
