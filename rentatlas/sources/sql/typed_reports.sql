SELECT nullif(incident_code, '') AS incident_code,
       nullif(district_code, '') AS district_code,
       nullif(district, '') AS district,
       nullif(neighborhood_code, '') AS neighborhood_code,
       nullif(neighborhood, '') AS neighborhood,
       try_cast(regexp_extract(year, '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INT) AS year,
       try_cast(regexp_extract(month, '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INT) AS month,
       nullif(month_name, '') AS month_name,
       try_cast(regexp_extract(n_incidents, '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS BIGINT) AS n_incidents,
       landed_at
FROM incidents
