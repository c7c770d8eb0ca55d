-- The highest version of the boosted model.
SELECT * FROM model_versions WHERE model_name = 'boosted' ORDER BY version DESC LIMIT 1
