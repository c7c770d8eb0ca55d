-- uses: input_samples AS samples, distance_verdicts
SELECT field AS feature, method, score, drifted, avg(drifted::INT) OVER () AS drift_share
FROM distance_verdicts
