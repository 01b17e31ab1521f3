-- needs: reconciled_sightings, reconciled_incidents
SELECT l.*, i.incidents
FROM reconciled_sightings l
JOIN reconciled_incidents i USING (id_neighborhood, year, month)
