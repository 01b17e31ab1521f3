-- needs: dated_listings
SELECT k._id AS id_neighborhood, year, month, count(DISTINCT property_code) AS active_ads,
       count(DISTINCT property_code) FILTER (is_first) AS new_ads,
       count(DISTINCT property_code) FILTER (is_last) AS ending_ads
FROM (
    SELECT property_code, neighborhood, year, month,
           rank() OVER (PARTITION BY property_code ORDER BY year, month) = 1 AS is_first,
           rank() OVER (PARTITION BY property_code ORDER BY year DESC, month DESC) = 1 AS is_last
    FROM dated_listings
    WHERE month BETWEEN 1 AND 12
) l
JOIN rent_lookup k ON k.ne IS NOT DISTINCT FROM l.neighborhood
GROUP BY ALL
