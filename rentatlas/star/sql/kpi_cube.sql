-- needs: fact_price_incidents, dim_place
SELECT CASE grouping(city, district_name, neighborhood_id)
           WHEN 0 THEN 'neighborhood' WHEN 1 THEN 'district' WHEN 3 THEN 'city' ELSE 'all' END AS place_level,
       CASE grouping(year_id, yearmonth) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS time_level,
       city, district_name, neighborhood_id, year_id, yearmonth,
       count(*) AS facts, avg(price) AS price, avg(incidents) AS incidents
FROM (SELECT * FROM fact_price_incidents JOIN dim_place USING (neighborhood_id))
GROUP BY ROLLUP (city, district_name, neighborhood_id), ROLLUP (year_id, yearmonth)
HAVING count(*) > 0
