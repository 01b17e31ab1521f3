SELECT 'listings' AS source, 'rent' AS lookup_name, neighborhood AS raw_name FROM listings
UNION ALL
SELECT 'incidents', 'income', nullif(neighborhood, '') FROM incidents
UNION ALL
SELECT 'income', 'income', neigh_name FROM income_docs
