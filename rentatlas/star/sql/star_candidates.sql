-- needs: dim_years, month_candidates, place_candidates, income_candidates, price_candidates, dim_place
SELECT 'years' AS table_name, year_id FROM dim_years
UNION ALL BY NAME
SELECT 'tabletime' AS table_name, reason, year_id, yearmonth FROM month_candidates
UNION ALL BY NAME
SELECT 'place' AS table_name, * FROM place_candidates
UNION ALL BY NAME
SELECT 'income' AS table_name, reason, year_id, neighborhood_id FROM income_candidates
UNION ALL BY NAME
SELECT 'price_incidents' AS table_name, year_id, yearmonth, neighborhood_id,
       CASE WHEN neighborhood_id NOT IN (SELECT p.neighborhood_id FROM dim_place p) THEN 'no_place' END AS reason
FROM price_candidates
