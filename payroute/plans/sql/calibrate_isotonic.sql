-- The isotonic value at a score is the largest, over all earlier starts, of the smallest pooled rate over all later ends.
WITH reached AS (
  SELECT psp, fold, node_no, count(*) AS n, sum(success)::BIGINT AS won
  FROM session_attempts JOIN attempt_leaves USING (purchase_group, attempt_number, psp) GROUP BY ALL
), leaves AS (
  SELECT psp, fold, node_no, coalesce(n, 0) AS n, coalesce(won, 0) AS n_success, score
  FROM model_nodes LEFT JOIN reached USING (psp, fold, node_no) WHERE feature IS NULL AND fold BETWEEN 0 AND 4
), points AS (
  SELECT psp, fold, score, sum(n) AS n, sum(n_success) AS won, sum(sum(n)) OVER up AS n_up, sum(sum(n_success)) OVER up AS won_up
  FROM leaves WHERE n > 0 GROUP BY psp, fold, score WINDOW up AS (PARTITION BY psp, fold ORDER BY score)
), from_start AS (
  SELECT psp, fold, p.score, a.score AS start, min((b.won_up - a.won_up + a.won) / (b.n_up - a.n_up + a.n)) AS rate
  FROM points AS p JOIN points AS a USING (psp, fold) JOIN points AS b USING (psp, fold)
  WHERE a.score <= p.score AND p.score <= b.score GROUP BY ALL
), fitted AS (
  SELECT psp, fold, score AS x, max(rate) AS y FROM from_start GROUP BY ALL
), neighbours AS (
  SELECT psp, fold, node_no, n, n_success, score,
         max(x) FILTER (x <= score) AS x0, max(y) FILTER (x <= score) AS y0,
         min(x) FILTER (x > score) AS x1, min(y) FILTER (x > score) AS y1
  FROM leaves LEFT JOIN fitted USING (psp, fold) GROUP BY ALL
)
SELECT psp, fold, node_no, n, n_success, score, coalesce(y0 + (y1 - y0) * (score - x0) / (x1 - x0), y0, y1) AS new_prob
FROM neighbours
