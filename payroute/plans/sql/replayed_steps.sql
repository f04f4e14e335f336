-- Every step of the model's routing for every session, at each opportunity cost of the sweep.
-- Each tree is first walked by the session's static features, taking both ways at a history split and noting
-- the range of history values that each way stands for. A step then looks up the leaves whose ranges it meets.
WITH RECURSIVE walk AS (
  SELECT purchase_group, x, [-1.0::DOUBLE, -1, -1, -1, -1, -1] AS above, [99.0::DOUBLE, 99, 99, 99, 99, 99] AS up_to, root.*
  FROM attempt_vectors JOIN model_steps AS root ON root.node_no = 1 AND root.fold BETWEEN 0 AND 4
  WHERE attempt_number = 1
  UNION ALL
  SELECT purchase_group, x,
         [if(i + 16 = walk.slot AND child.node_no % 2 = 1, greatest(v, walk.threshold), v) FOR v, i IN above],
         [if(i + 16 = walk.slot AND child.node_no % 2 = 0, least(v, coalesce(walk.threshold, -1)), v) FOR v, i IN up_to],
         child.*
  FROM walk JOIN model_steps AS child ON child.psp = walk.psp AND child.fold = walk.fold AND child.node_no // 2 = walk.node_no
  WHERE walk.slot > 16 OR (walk.slot <= 16 AND child.node_no % 2 = if(x[walk.slot] <= walk.threshold, 0, 1))
), reachable AS MATERIALIZED (
  SELECT purchase_group, psp, prob, greatest(above[1], above[2]) AS k_above, least(up_to[1], up_to[2]) AS k_up_to,
         above[3] AS m_above, up_to[3] AS m_up_to, above[4] AS g_above, up_to[4] AS g_up_to,
         above[5] AS u_above, up_to[5] AS u_up_to, above[6] AS s_above, up_to[6] AS s_up_to
  FROM walk WHERE feature IS NULL
), steps AS (
  SELECT purchase_group, unnest([0, 2, 4, 6, 8, 10]) AS c_percent, 0 AS k, 0 AS m, 0 AS g, 0 AS u, 0 AS s,
         NULL::VARCHAR AS pick, NULL::DOUBLE AS bv, false AS from_log, false AS succeeded
  FROM session_attempts WHERE attempt_number = 1
  UNION ALL (
    WITH chances AS (
      SELECT steps.purchase_group, c_percent, k, m, g, u, s, logged.psp AS logged_psp, logged.success, leaf.psp,
             avg(leaf.prob) AS p
      FROM steps
      JOIN session_attempts AS logged ON logged.purchase_group = steps.purchase_group AND logged.attempt_number = k + 1
      JOIN reachable AS leaf ON leaf.purchase_group = steps.purchase_group
      WHERE NOT succeeded AND k < 10 AND k > k_above AND k <= k_up_to
        AND m > m_above AND m <= m_up_to AND g > g_above AND g <= g_up_to
        AND u > u_above AND u <= u_up_to AND s > s_above AND s <= s_up_to
      GROUP BY ALL
    ), tied AS (
      SELECT *, p * 10 - p * fee_success - (1 - p) * fee_failure - (1 - p) * 2 * c_percent AS value
      FROM chances JOIN provider_fees USING (psp)
      QUALIFY value >= max(value) OVER (PARTITION BY purchase_group, c_percent) - 1e-9
    )
    SELECT purchase_group, c_percent, k + 1, m + (psp = 'Moneycard')::INT, g + (psp = 'Goldcard')::INT,
           u + (psp = 'UK_Card')::INT, s + (psp = 'Simplecard')::INT, psp, value, psp = logged_psp,
           if(psp = logged_psp, success = 1,
              ('0x' || left(md5('13|replay|' || purchase_group || '|' || k), 13))::BIGINT / 2 ^ 52 < p)
    FROM tied QUALIFY row_number() OVER (PARTITION BY purchase_group, c_percent ORDER BY psp_order) = 1
  )
)
SELECT purchase_group, c_percent, k AS step, psp, bv, from_log, succeeded, if(succeeded, fee_success, fee_failure) AS fee
FROM steps JOIN provider_fees ON psp = pick
