-- uses: scored_arrivals
SELECT least(risk_score // 100 * 100, 900) AS band,
    count(*) AS n_applications,
    sum(credit_amount) AS total_amount,
    avg(probability) AS mean_probability,
    count(target) AS n_labelled,
    count(*) FILTER (target = 1) AS n_bad,
    avg(target) AS bad_rate
FROM scored_arrivals
GROUP BY ALL
