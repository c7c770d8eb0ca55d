-- Held-out scores grouped by model and branch.
-- uses: usable_scores
SELECT {model_name: model_name, branch_id: branch_id} AS grp, probability, target FROM usable_scores
