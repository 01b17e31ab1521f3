-- needs: formatted_listings
SELECT year AS year_id, year::VARCHAR || month::VARCHAR AS yearmonth, id_neighborhood AS neighborhood_id,
       avg(latitude) AS latitude, avg(longitude) AS longitude, avg(price) AS price, avg(incidents) AS incidents
FROM formatted_listings
GROUP BY year, month, id_neighborhood
