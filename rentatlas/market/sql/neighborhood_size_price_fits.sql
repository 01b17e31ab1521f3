-- needs: model_dataset
SELECT id_neighborhood, count(*) AS listings,
       CASE WHEN count(DISTINCT size) > 1 THEN regr_slope(price, size) END AS slope,
       CASE WHEN count(DISTINCT size) > 1 THEN regr_intercept(price, size) END AS intercept,
       CASE WHEN count(DISTINCT size) > 1 AND count(DISTINCT price) > 1 THEN regr_r2(price, size) END AS r2
FROM model_dataset
WHERE price IS NOT NULL AND size IS NOT NULL
GROUP BY id_neighborhood
