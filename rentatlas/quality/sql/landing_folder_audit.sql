SELECT folder, regexp_matches(folder, '^[0-9]{4}_[0-9]{1,2}_') AS dated, count(*) AS listings,
       count(*) - count(DISTINCT (district, neighborhood, municipality, bathrooms, distance, exterior, floor,
                                  latitude, longitude, price, price_by_area, property_type, rooms, size, status))
           AS repeats,
       count(*) FILTER (neighborhood IS NULL) AS no_neighborhood,
       count(*) - count(*) FILTER (price > 0) AS bad_price,
       count(*) - count(*) FILTER (size > 0) AS bad_size,
       count(*) - count(*) FILTER (regexp_full_match(distance, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')) AS bad_distance
FROM listings
GROUP BY folder
