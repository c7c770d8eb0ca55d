-- Each model's latest score of a case, once for every other model that scored the case too.
-- uses: usable_scores
WITH latest AS (
    SELECT * FROM usable_scores
    QUALIFY row_number() OVER (
        PARTITION BY model_name, case_id ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT {own: a.model_name, rival: b.model_name} AS grp, a.probability, a.target,
    (a.probability >= 0.5) != (b.probability >= 0.5) AS disagrees
FROM latest a JOIN latest b ON a.case_id = b.case_id AND a.model_name != b.model_name
