-- needs: formatted_sightings
SELECT * EXCLUDE (property_code, folder, landed_at),
       CASE WHEN landed_at < TIMESTAMP '2020-07-01' THEN 1 WHEN landed_at < TIMESTAMP '2021-04-01' THEN 2 ELSE 3 END
           AS load_no
FROM formatted_sightings
