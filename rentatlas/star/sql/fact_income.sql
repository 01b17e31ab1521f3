-- needs: income_candidates
SELECT * EXCLUDE (reason) FROM income_candidates WHERE reason IS NULL
