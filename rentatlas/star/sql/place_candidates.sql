-- needs: formatted_listings
SELECT * EXCLUDE (too_long),
       CASE WHEN too_long THEN 'too_long'
            WHEN row_number() OVER (
                PARTITION BY neighborhood_id, too_long
                ORDER BY neighborhood_name NULLS LAST, district_name NULLS LAST, city NULLS LAST
            ) > 1 THEN 'duplicate_key' END AS reason
FROM (
    SELECT DISTINCT id_neighborhood AS neighborhood_id, neighborhood AS neighborhood_name,
           district AS district_name, city,
           greatest(length(id_neighborhood), length(neighborhood), length(district), length(city)) > 100 AS too_long
    FROM formatted_listings
)
