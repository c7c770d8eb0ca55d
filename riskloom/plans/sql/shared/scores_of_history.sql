-- The labelled history as scored by the latest boosted model.
-- uses: training_history AS subjects, latest_boosted AS models, scores
SELECT version AS grp, probability, target FROM scores
