-- needs: reconciled_sightings
SELECT * EXCLUDE (property_code, folder, landed_at) FROM reconciled_sightings
