-- The highest version of the logistic model.
SELECT * FROM model_versions WHERE model_name = 'logistic' ORDER BY version DESC LIMIT 1
