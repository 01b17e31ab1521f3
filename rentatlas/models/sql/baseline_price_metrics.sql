-- needs: baseline_estimates
SELECT model_type, count(error) AS test_rows,
       CASE WHEN count(DISTINCT price) > 1 THEN 1 - avg(error * error) / var_pop(price) END AS r2,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (SELECT unnest(['neighborhood_mean', 'area_rate']) AS model_type)
LEFT JOIN (
    SELECT 'neighborhood_mean' AS model_type, price, neighborhood_mean - price AS error
    FROM baseline_estimates WHERE neighborhood_mean IS NOT NULL
    UNION ALL
    SELECT 'area_rate', price, area_rate - price FROM baseline_estimates WHERE area_rate IS NOT NULL
) USING (model_type)
GROUP BY model_type
