SELECT k.neighborhood_reconciled AS neighborhood, k._id AS id_neighborhood, d.district_name AS district,
       d.entry.year AS year, d.entry.pop AS population, d.entry.rfd AS rfd
FROM (SELECT neigh_name, district_name, unnest(info) AS entry FROM income_docs) d
JOIN income_lookup k ON k.neighborhood IS NOT DISTINCT FROM d.neigh_name
