-- needs: formatted_sightings
SELECT * EXCLUDE (property_code, folder, landed_at) FROM formatted_sightings
