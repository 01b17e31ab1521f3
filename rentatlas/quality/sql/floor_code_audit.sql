-- needs: floor_levels
SELECT raw_floor, floor_level, count(*) AS listings, count(DISTINCT property_code) AS properties
FROM listings
JOIN floor_levels ON raw_floor IS NOT DISTINCT FROM floor
GROUP BY ALL
