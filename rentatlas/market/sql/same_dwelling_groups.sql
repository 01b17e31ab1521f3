WITH RECURSIVE spokes AS (
    SELECT property_code AS a, min(property_code) OVER (PARTITION BY latitude, longitude, size) AS b
    FROM listings
    WHERE latitude + longitude + size IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
    UNION
    SELECT property_code, min(property_code) OVER (PARTITION BY neighborhood, address, floor, size)
    FROM listings
    WHERE neighborhood || address || floor IS NOT NULL AND size IS NOT NULL
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reach(code, origin) AS (
    SELECT property_code, property_code FROM listings
    UNION
    SELECT links.b, reach.origin FROM reach JOIN links ON links.a = reach.code WHERE reach.origin < links.b
)
SELECT *, count(*) OVER (PARTITION BY dwelling_id) AS ads
FROM (SELECT code AS property_code, min(origin) AS dwelling_id FROM reach GROUP BY code)
