SELECT raw_floor,
       CASE raw_floor WHEN 'bj' THEN 0 WHEN 'en' THEN 1 WHEN 'st' THEN 2
            ELSE if(number > 0, number + 2, number) END::DOUBLE AS floor_level
FROM (
    SELECT DISTINCT floor AS raw_floor,
           try_cast(regexp_extract(floor, '^ *([+-]?[0-9]{1,9}(\.[0-9]+)?) *$', 1) AS DOUBLE) AS number
    FROM listings
)
