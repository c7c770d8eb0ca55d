-- uses: training_history AS subjects, latest_boosted AS models, reached_leaves
SELECT tree_no,
    avg(-ln(least(greatest(given, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
    row_number() OVER (ORDER BY log_loss, tree_no) = 1 AS is_best
FROM (
    SELECT tree_no,
        1 / (1 + exp(-intercept - sum(leaf) OVER (PARTITION BY row_id ORDER BY tree_no))) AS p,
        CASE target WHEN 1 THEN p ELSE 1 - p END AS given
    FROM reached_leaves JOIN subjects USING (row_id) JOIN models USING (model_id)
)
GROUP BY tree_no
