-- Labelled production applications as scored by every version.
-- uses: valid_arrivals AS subjects, all_versions AS models, scores
SELECT {model_name: model_name, version: version} AS grp, app_id, probability, target
FROM scores
WHERE target IS NOT NULL
