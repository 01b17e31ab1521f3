-- needs: model_dataset, floor_medians
SELECT *,
       price + bathrooms + distance + floor + price_by_area + rooms + size + year + month + incidents + population
           + rfd + exterior IS NOT NULL AS usable
FROM (
    SELECT d.* REPLACE (
               try_cast(regexp_extract(d.distance, '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INT) AS distance,
               coalesce(trunc(d.floor), m.floor_median,
                        (SELECT round(median(t.floor)) FROM model_dataset t WHERE t.year <= 2020))::INT AS floor),
           CASE WHEN d.floor IS NOT NULL THEN 'given' WHEN m.floor_median IS NOT NULL THEN 'neighborhood'
                ELSE 'overall' END AS floor_source
    FROM model_dataset d
    LEFT JOIN floor_medians m ON m.id_neighborhood = d.id_neighborhood
)
