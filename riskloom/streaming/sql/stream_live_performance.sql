-- uses: scored_arrivals
SELECT month, count(*) AS n_scored,
    count(*) FILTER (target = 1 AND risk_label = 'bad') AS tp,
    count(*) FILTER (target = 0 AND risk_label = 'bad') AS fp,
    count(*) FILTER (target = 1 AND risk_label = 'good') AS fn,
    count(*) FILTER (target = 0 AND risk_label = 'good') AS tn
FROM scored_arrivals
GROUP BY month
