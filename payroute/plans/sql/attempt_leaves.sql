-- The leaf that each attempt reaches in every stored tree of every provider.
WITH RECURSIVE walk AS (
  SELECT purchase_group, attempt_number, x, root.* FROM attempt_vectors JOIN model_steps AS root ON root.node_no = 1
  UNION ALL
  SELECT purchase_group, attempt_number, x, child.*
  FROM walk JOIN model_steps AS child ON child.psp = walk.psp AND child.fold = walk.fold
   AND child.node_no = 2 * walk.node_no + if(x[walk.slot] <= walk.threshold, 0, 1)
  WHERE walk.feature IS NOT NULL
)
SELECT purchase_group, attempt_number, psp, fold, node_no, score, prob FROM walk WHERE feature IS NULL
