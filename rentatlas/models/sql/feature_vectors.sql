-- needs: floor_imputation, category_indexes
WITH one_hot AS (
    SELECT feature, category, (row_number() OVER (ORDER BY feature, category_index) - 1)::INT AS slot
    FROM category_indexes
    WHERE category IS NOT NULL
), parts AS (
    SELECT r.id_neighborhood, r.year, r.month, r.price, (SELECT count(*) FROM one_hot) AS blocks,
           [s FOR s IN [d.slot, n.slot, p.slot, st.slot] IF s IS NOT NULL] AS ones,
           [bathrooms, distance, floor, price_by_area, rooms, size, year, month, incidents, population, rfd,
            exterior]::DOUBLE[] AS numbers
    FROM floor_imputation r
    LEFT JOIN one_hot d ON d.feature = 'district' AND d.category = r.district
    LEFT JOIN one_hot n ON n.feature = 'neighborhood' AND n.category = r.neighborhood
    LEFT JOIN one_hot p ON p.feature = 'property_type' AND p.category = r.property_type
    LEFT JOIN one_hot st ON st.feature = 'status' AND st.category = r.status
    WHERE r.usable
)
SELECT id_neighborhood, year, month, price, (blocks + 12)::INT AS width,
       (ones || [blocks + i FOR i IN range(12) IF numbers[i + 1] <> 0])::INT[] AS slots,
       ([1.0::DOUBLE FOR s IN ones] || [x FOR x IN numbers IF x <> 0])::DOUBLE[] AS entries
FROM parts
