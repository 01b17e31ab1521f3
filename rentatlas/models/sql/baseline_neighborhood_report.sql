-- needs: baseline_estimates
SELECT replace(neighborhood, '''', '') AS neighborhood, avg(latitude) AS latitude, avg(longitude) AS longitude,
       avg(price) AS price_mean, avg(area_rate) AS prediction_mean, median(price) AS price_median,
       median(area_rate) AS prediction_median, count(area_rate) AS count_per_neighborhood
FROM baseline_estimates
GROUP BY 1
