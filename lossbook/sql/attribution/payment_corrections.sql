-- uses: window_corrections
SELECT * EXCLUDE (weeks) FROM window_corrections WHERE weeks = 3
