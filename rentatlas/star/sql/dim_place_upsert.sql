-- needs: formatted_listings
WITH places AS (
    SELECT year <= 2020 AS is_stored, id_neighborhood AS id, neighborhood AS name, district, city
    FROM formatted_listings
    WHERE greatest(length(id_neighborhood), length(neighborhood), length(district), length(city)) <= 100
    QUALIFY row_number() OVER (
        PARTITION BY year <= 2020, id_neighborhood
        ORDER BY neighborhood NULLS LAST, district NULLS LAST, city NULLS LAST
    ) = 1
)
SELECT coalesce(n.id, o.id) AS neighborhood_id,
       if(n.id IS NULL, o.name, n.name) AS neighborhood_name,
       if(n.id IS NULL, o.district, n.district) AS district_name,
       if(n.id IS NULL, o.city, n.city) AS city,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN n.id IS NULL THEN 'kept'
            WHEN o.name IS DISTINCT FROM n.name OR o.district IS DISTINCT FROM n.district
                 OR o.city IS DISTINCT FROM n.city THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT * FROM places WHERE is_stored) o
FULL JOIN (SELECT * FROM places WHERE NOT is_stored) n ON n.id = o.id
