-- needs: month_candidates
SELECT * EXCLUDE (reason) FROM month_candidates WHERE reason IS NULL
