WITH RECURSIVE vectors AS (
  SELECT request_id, [
    amount::DOUBLE, secured_3d, hour, day_of_week, day_of_month, is_weekend, is_night, is_morning, is_afternoon, is_evening,
    in_germany, in_austria, in_switzerland, is_visa, is_master, is_diners, 0, 0, 0, 0, 0, 0
  ] AS x
  FROM request_features
), walk AS (
  SELECT request_id, x, root.* FROM vectors JOIN model_steps AS root ON root.node_no = 1 AND root.fold BETWEEN 0 AND 4
  UNION ALL
  SELECT request_id, x, child.*
  FROM walk JOIN model_steps AS child ON child.psp = walk.psp AND child.fold = walk.fold
   AND child.node_no = 2 * walk.node_no + if(x[walk.slot] <= walk.threshold, 0, 1)
  WHERE walk.feature IS NOT NULL
), chances AS (
  SELECT request_id, psp, x[1] AS basket, avg(prob) AS prob FROM walk WHERE feature IS NULL GROUP BY ALL
), offers AS (
  SELECT *, prob * fee_success + (1 - prob) * fee_failure AS exp_cost, 0.05 * prob * basket AS exp_revenue,
         exp_revenue - exp_cost - 0.04 * (1 - prob) * basket AS bv
  FROM chances JOIN provider_fees USING (psp)
)
SELECT request_id, psp, prob, exp_cost, exp_revenue, bv,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(bv, 9) DESC, psp_order))::INT AS place
FROM offers
