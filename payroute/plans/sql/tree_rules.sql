WITH RECURSIVE walked AS (
  SELECT *, 0 AS depth, '' AS rule, n_rows AS root_rows FROM model_nodes WHERE fold = -1 AND node_no = 1
  UNION ALL
  SELECT child.*, parent.depth + 1,
         if(parent.depth = 0, '', parent.rule || ' and ') || parent.feature
           || if(child.node_no % 2 = 0, ' <= ', ' > ') || printf('%.3f', parent.threshold),
         parent.root_rows
  FROM walked AS parent
  JOIN model_nodes AS child ON child.psp = parent.psp AND child.fold = -1 AND child.node_no // 2 = parent.node_no
  WHERE parent.depth < 4
)
SELECT psp, node_no, depth, rule, n_rows / root_rows AS row_share, score AS success_share,
       2 * score * (1 - score) AS impurity, if(score > 0.5, 'Success', 'Failure') AS predicted,
       feature IS NULL AS is_leaf, feature IS NOT NULL AND depth = 4 AS truncated
FROM walked
