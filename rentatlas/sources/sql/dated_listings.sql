SELECT *, try_cast(split_part(folder, '_', 1) AS INT) AS year, try_cast(split_part(folder, '_', 2) AS INT) AS month
FROM listings
WHERE regexp_matches(folder, '^[0-9]{4}_[0-9]{1,2}_')
