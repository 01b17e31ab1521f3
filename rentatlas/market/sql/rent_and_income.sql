-- needs: fact_price_incidents, fact_income
SELECT *
FROM (SELECT year_id, neighborhood_id, avg(price) AS price FROM fact_price_incidents GROUP BY ALL)
JOIN (SELECT year_id, neighborhood_id, avg(rfd) AS rfd FROM fact_income GROUP BY ALL) USING (year_id, neighborhood_id)
WHERE price IS NOT NULL AND rfd IS NOT NULL
