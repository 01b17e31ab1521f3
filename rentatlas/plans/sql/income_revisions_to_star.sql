-- needs: income_export_merge, fact_income
WITH revisions AS (
    SELECT * FROM income_export_merge WHERE file_name IS NOT NULL
), entries AS (
    SELECT neigh_name, entry.year AS year, entry.rfd AS rfd
    FROM (SELECT neigh_name, district_name, unnest(info) AS entry FROM income_docs) d
    ANTI JOIN revisions r
        ON r.neigh_name = d.neigh_name AND r.district_name IS NOT DISTINCT FROM d.district_name AND r.year = entry.year
    UNION ALL
    SELECT neigh_name, year, rfd FROM revisions
), later AS (
    SELECT k._id AS neighborhood_id, CASE year WHEN 2016 THEN 2020 WHEN 2017 THEN 2021 ELSE year END AS year_id,
           count(*) AS n, avg(rfd) AS rfd
    FROM entries
    JOIN income_lookup k ON k.neighborhood IS NOT DISTINCT FROM neigh_name
    GROUP BY ALL
), earlier AS (
    SELECT neighborhood_id, year_id, count(*) AS n, avg(rfd) AS rfd FROM fact_income GROUP BY ALL
)
SELECT l.neighborhood_id, l.year_id, coalesce(e.n, 0) AS rows_before, l.n AS rows_after,
       e.rfd AS rfd_before, l.rfd AS rfd_after
FROM later l
JOIN dim_place p ON p.neighborhood_id = l.neighborhood_id
LEFT JOIN earlier e ON e.neighborhood_id = l.neighborhood_id AND e.year_id IS NOT DISTINCT FROM l.year_id
WHERE l.year_id IS NULL OR l.year_id IN (SELECT y.year_id FROM dim_years y)
