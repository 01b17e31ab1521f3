SELECT 'rent' AS lookup_name, ne AS raw_name, _id FROM rent_lookup
UNION ALL
SELECT 'income', neighborhood, _id FROM income_lookup
