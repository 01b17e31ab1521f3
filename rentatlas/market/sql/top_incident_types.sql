-- needs: typed_reports
SELECT id_neighborhood, year, (row_number() OVER (place_year ORDER BY n DESC, incident_code))::INT AS type_rank,
       incident_code, n AS incidents, n / nullif(sum(n) OVER place_year, 0) AS share
FROM (
    SELECT k._id AS id_neighborhood, year, incident_code, coalesce(sum(n_incidents), 0)::BIGINT AS n
    FROM typed_reports r
    JOIN (SELECT DISTINCT _id, neighborhood FROM income_lookup) k ON k.neighborhood IS NOT DISTINCT FROM r.neighborhood
    WHERE year IS NOT NULL AND incident_code IS NOT NULL
    GROUP BY ALL
)
WINDOW place_year AS (PARTITION BY id_neighborhood, year)
QUALIFY type_rank <= 3
