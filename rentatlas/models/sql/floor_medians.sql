-- needs: model_dataset
SELECT id_neighborhood, count(floor) AS known_floors, count(*) - count(floor) AS missing_floors,
       round(median(floor))::INT AS floor_median
FROM model_dataset
WHERE year <= 2020
GROUP BY ALL
