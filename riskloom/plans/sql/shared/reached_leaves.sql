-- The leaf that each of the "subjects" reaches in each tree of the "models", to depth nine.
-- uses: input_values
SELECT row_id, model_id, tree_no, leaves[list_reduce(range(9), lambda node, level: coalesce(
    CASE WHEN x[places[node]] < thresholds[node] THEN yes_nodes[node] ELSE no_nodes[node] END, node
), 1)] AS leaf
FROM (SELECT row_id, model_id, list(input_value ORDER BY place) AS x FROM input_values GROUP BY ALL)
JOIN (
    SELECT model_id, tree_no,
        [list_position([i.feature FOR i IN inputs], n.feature) FOR n IN nodes] AS places,
        [n.threshold FOR n IN nodes] AS thresholds,
        [n.yes_node + 1 FOR n IN nodes] AS yes_nodes,
        [n.no_node + 1 FOR n IN nodes] AS no_nodes,
        [n.leaf FOR n IN nodes] AS leaves
    FROM model_trees JOIN models USING (model_id)
) USING (model_id)
