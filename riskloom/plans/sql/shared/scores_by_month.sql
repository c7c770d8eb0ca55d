-- Labelled production scores grouped by month.
-- uses: scored_arrivals
SELECT month AS grp, probability, target FROM scored_arrivals WHERE target IS NOT NULL
