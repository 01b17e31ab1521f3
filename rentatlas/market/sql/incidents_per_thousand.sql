-- needs: reconciled_incidents, income_by_listing_year
SELECT id_neighborhood, year, t.incidents, population,
       CASE WHEN population > 0 THEN 1000 * t.incidents / population END AS per_thousand
FROM (SELECT id_neighborhood, year, sum(incidents)::BIGINT AS incidents FROM reconciled_incidents GROUP BY ALL) t
LEFT JOIN (SELECT id_neighborhood, year, avg(population) AS population FROM income_by_listing_year GROUP BY ALL)
    USING (id_neighborhood, year)
WHERE year IS NOT NULL
