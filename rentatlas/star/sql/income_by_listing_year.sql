-- needs: formatted_income
SELECT id_neighborhood, CASE year WHEN 2016 THEN 2020 WHEN 2017 THEN 2021 ELSE year END AS year, population, rfd
FROM formatted_income
