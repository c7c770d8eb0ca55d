-- uses: scored_requests
SELECT * FROM scored_requests
