-- needs: formatted_sightings
SELECT year AS year_id, year::VARCHAR || month::VARCHAR AS yearmonth, id_neighborhood AS neighborhood_id,
       avg(latitude) AS latitude, avg(longitude) AS longitude, avg(price) AS price, avg(incidents) AS incidents,
       count(*) AS listings,
       CASE WHEN max(landed_at) < TIMESTAMP '2021-01-01' THEN 'kept'
            WHEN min(landed_at) >= TIMESTAMP '2021-01-01' THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM formatted_sightings
GROUP BY year, month, id_neighborhood
