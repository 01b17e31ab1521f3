WITH placed AS (
    SELECT neighborhood, latitude, longitude FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), centres AS (
    SELECT _id, median(latitude) AS lat, median(longitude) AS lon
    FROM placed
    JOIN (SELECT DISTINCT _id, ne FROM rent_lookup) ON ne = neighborhood
    GROUP BY _id
), points AS (
    SELECT latitude, longitude, count(*) AS listings FROM placed ANTI JOIN rent_lookup ON ne = neighborhood GROUP BY ALL
), measured AS (
    SELECT points.*, _id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lon - longitude) / 2), 2)))) AS apart
    FROM points
    LEFT JOIN centres ON lat BETWEEN latitude - 0.02 AND latitude + 0.02
)
SELECT latitude, longitude, listings, if(apart <= 2000, _id, NULL) AS id_neighborhood,
       if(apart <= 2000, apart, NULL) AS metres
FROM measured
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY apart, _id) = 1
