-- Every registered version.
SELECT * FROM model_versions
