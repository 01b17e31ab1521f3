-- needs: formatted_listings, reconciled_listings, typed_reports
WITH early_totals AS (
    SELECT neighborhood, year, month, coalesce(sum(n_incidents), 0) AS incidents
    FROM typed_reports
    WHERE landed_at < TIMESTAMP '2021-07-01'
    GROUP BY district_code, district, neighborhood_code, neighborhood, year, month, month_name
), earlier AS (
    SELECT l.id_neighborhood, l.year, l.month, count(*) AS n, avg(t.incidents) AS incidents
    FROM early_totals t
    JOIN income_lookup k ON k.neighborhood IS NOT DISTINCT FROM t.neighborhood
    JOIN reconciled_listings l ON l.id_neighborhood = k._id AND l.year = t.year AND l.month = t.month
    GROUP BY ALL
), later AS (
    SELECT id_neighborhood, year, month, count(*) AS n, avg(incidents) AS incidents
    FROM formatted_listings
    GROUP BY ALL
)
SELECT id_neighborhood, year, month, coalesce(earlier.n, 0) AS rows_before, later.n AS rows_after,
       earlier.incidents AS incidents_before, later.incidents AS incidents_after
FROM later
LEFT JOIN earlier USING (id_neighborhood, year, month)
