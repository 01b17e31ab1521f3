-- needs: rent_and_income
SELECT year_id, neighborhoods, if(is_defined, r, NULL) AS correlation, if(is_defined, b, NULL) AS slope
FROM (
    SELECT year_id, count(*) AS neighborhoods, corr(price, rfd) AS r, regr_slope(price, rfd) AS b,
           count(*) >= 3 AND count(DISTINCT price) > 1 AND count(DISTINCT rfd) > 1 AS is_defined
    FROM rent_and_income
    GROUP BY year_id
)
