-- needs: floor_imputation
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY category IS NULL, sum(n) DESC, category) - 1)::INT
           AS category_index,
       category, sum(n)::BIGINT AS frequency
FROM (
    SELECT unnest(['district', 'neighborhood', 'property_type', 'status']) AS feature,
           unnest([district, neighborhood, property_type, status]) AS category, 1 AS n
    FROM floor_imputation
    WHERE usable AND year <= 2020
    UNION ALL
    SELECT unnest(['district', 'neighborhood', 'property_type', 'status']), NULL, 0
)
GROUP BY feature, category
