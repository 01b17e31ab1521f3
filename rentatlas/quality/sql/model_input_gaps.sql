-- needs: floor_imputation
SELECT year, input_name, count(*) AS missing_rows, count(*) FILTER (len(missing) = 1) AS recoverable_rows
FROM (
    SELECT year,
           list_where(
               ['price', 'bathrooms', 'distance', 'floor', 'price_by_area', 'rooms', 'size', 'population', 'rfd'],
               [price IS NULL, bathrooms IS NULL, distance IS NULL, floor IS NULL, price_by_area IS NULL,
                rooms IS NULL, size IS NULL, population IS NULL, rfd IS NULL]) AS missing
    FROM floor_imputation
), unnest(missing) AS gaps(input_name)
GROUP BY ALL
