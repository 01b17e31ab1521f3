-- needs: dated_listings
SELECT year, floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x, count(*) AS listings,
       count(DISTINCT property_code) AS properties, median(price) AS price_median,
       avg(price_by_area) AS price_by_area_mean
FROM dated_listings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
