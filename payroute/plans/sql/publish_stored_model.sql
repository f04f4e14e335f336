SELECT psp, fold, count(*)::INT AS n_nodes, (count(*) - count(feature))::INT AS n_leaves,
       floor(log2(max(node_no)))::INT AS depth, count(DISTINCT feature)::INT AS n_features,
       (sum(n_rows) FILTER (feature IS NULL))::BIGINT AS n_train,
       min(prob) FILTER (feature IS NULL) AS min_prob, max(prob) FILTER (feature IS NULL) AS max_prob
FROM model_nodes GROUP BY psp, fold
