-- needs: dated_listings, reconciled_incidents, formatted_listings, model_dataset
WITH fates AS (
    SELECT year, month,
           CASE WHEN NOT EXISTS (SELECT 1 FROM rent_lookup k WHERE k.ne IS NOT DISTINCT FROM l.neighborhood)
                    THEN 'unmatched'
                WHEN NOT EXISTS (
                    SELECT 1 FROM rent_lookup k JOIN reconciled_incidents i ON i.id_neighborhood = k._id
                    WHERE k.ne IS NOT DISTINCT FROM l.neighborhood AND i.year = l.year AND i.month = l.month
                ) THEN 'no_incidents'
                ELSE 'kept' END AS fate
    FROM dated_listings l
    UNION ALL
    SELECT NULL, NULL, 'undated' FROM listings WHERE folder NOT IN (SELECT folder FROM dated_listings)
)
SELECT year, month, count(*) AS landed, count(*) FILTER (fate = 'undated') AS undated,
       count(*) FILTER (fate = 'unmatched') AS unmatched, count(*) FILTER (fate = 'no_incidents') AS no_incidents,
       count(*) FILTER (fate = 'kept') AS kept,
       (SELECT count(*) FROM formatted_listings r WHERE r.year = f.year AND r.month = f.month) AS formatted_rows,
       (SELECT count(*) FROM model_dataset r WHERE r.year = f.year AND r.month = f.month) AS model_rows
FROM fates f
GROUP BY year, month
