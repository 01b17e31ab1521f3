-- needs: model_dataset
WITH train AS (SELECT * FROM model_dataset WHERE price IS NOT NULL AND year <= 2020)
SELECT d.*,
       coalesce(m.price, (SELECT avg(price) FROM train)) AS neighborhood_mean,
       d.size * coalesce(m.rate, (SELECT avg(price_by_area) FROM train)) AS area_rate
FROM model_dataset d
LEFT JOIN (SELECT id_neighborhood, avg(price) AS price, avg(price_by_area) AS rate FROM train GROUP BY ALL) m
    ON m.id_neighborhood = d.id_neighborhood
WHERE d.price IS NOT NULL AND d.year > 2020
