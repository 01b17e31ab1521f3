-- needs: dated_listings, reconciled_incidents
SELECT g.*,
       (SELECT count(DISTINCT r.id_neighborhood) FROM reconciled_incidents r
        WHERE r.year = g.year AND r.month = g.month) AS reporting_places
FROM (
    SELECT k._id AS id_neighborhood, l.year, l.month, count(*) AS lost_listings
    FROM dated_listings l
    JOIN (SELECT DISTINCT _id, ne FROM rent_lookup) k ON k.ne IS NOT DISTINCT FROM l.neighborhood
    GROUP BY ALL
) g
ANTI JOIN reconciled_incidents USING (id_neighborhood, year, month)
