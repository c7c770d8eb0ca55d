-- The applicants of accepted requests as scored by the latest boosted model.
-- uses: request_applicants AS subjects, latest_boosted AS models, scores
SELECT request_id, position, risk_label, probability_bad, risk_score FROM scores
