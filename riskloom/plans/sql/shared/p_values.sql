-- The "tests" with the upper tail of their statistic. A squared z is a chi-square of one degree.
SELECT *, CASE WHEN tail < 1e-9 THEN 0 ELSE least(tail, 1) END AS p_value
FROM (
    SELECT *, CASE
        WHEN statistic IS NULL THEN 0
        WHEN method = 'ks' AND statistic < 0.1 THEN 1
        WHEN method = 'ks' THEN 2 * list_sum(
            [pow(-1, k - 1) * exp(-2 * pow(k * statistic, 2)) FOR k IN range(1, 100)])
        WHEN half = 0 OR shape = 0 THEN 1
        WHEN half > 100 + 2 * shape THEN 0
        ELSE 1 - list_sum(
            [exp((shape + k) * ln(half) - half - lgamma(shape + k + 1)) FOR k IN range(500)])
        END AS tail
    FROM (
        SELECT *,
            CASE method WHEN 'z' THEN statistic * statistic ELSE statistic END / 2 AS half,
            CASE method WHEN 'z' THEN 1 ELSE n_levels - 1 END / 2 AS shape
        FROM tests
    )
)
