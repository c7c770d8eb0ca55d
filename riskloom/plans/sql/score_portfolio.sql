-- uses: scored_arrivals
SELECT app_id, branch_id, version, risk_label, probability_bad, risk_score FROM scored_arrivals
