-- The valid production applications as scored by the latest boosted model.
-- uses: valid_arrivals AS subjects, latest_boosted AS models, scores
SELECT * FROM scores
