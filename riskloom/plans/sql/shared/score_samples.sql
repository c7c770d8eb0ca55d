-- Each production month's probabilities together with the whole baseline's.
-- uses: valid_applicants AS subjects, latest_boosted AS models, scores
SELECT side, 'probability' AS field, probability AS value, NULL AS level,
    unnest(CASE side WHEN 'current' THEN [month]
        ELSE (SELECT list(DISTINCT month) FROM subjects WHERE side = 'current') END) AS grp
FROM scores
