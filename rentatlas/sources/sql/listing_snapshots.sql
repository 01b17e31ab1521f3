SELECT *,
       try_strptime(regexp_extract(folder, '^([0-9]{4}_[0-9]{1,2}_[0-9]{1,2})_', 1), '%Y_%m_%d')::DATE AS seen_on
FROM listings
