-- needs: rent_and_income, dim_place
SELECT year_id, neighborhood_id, city, price, rfd, 100 * price / rfd AS burden,
       (rank() OVER (PARTITION BY city, year_id ORDER BY 100 * price / rfd DESC))::INT AS burden_rank
FROM rent_and_income
JOIN dim_place USING (neighborhood_id)
WHERE rfd > 0
