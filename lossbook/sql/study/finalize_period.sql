-- uses: capped_outcomes
SELECT * EXCLUDE (method, capped) FROM capped_outcomes WHERE method = 'body'
