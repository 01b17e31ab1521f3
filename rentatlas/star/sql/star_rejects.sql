-- needs: star_candidates
SELECT table_name, reason, year_id, yearmonth, neighborhood_id, neighborhood_name, district_name, city
FROM star_candidates
WHERE reason IS NOT NULL
