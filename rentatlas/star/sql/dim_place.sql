-- needs: place_candidates
SELECT * EXCLUDE (reason) FROM place_candidates WHERE reason IS NULL
