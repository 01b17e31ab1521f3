-- needs: fact_price_incidents, fact_income, dim_time, dim_place
SELECT f.year_id, f.yearmonth, f.neighborhood_id, t.month_numb, t.month_name, p.neighborhood_name,
       p.district_name, p.city, f.latitude, f.longitude, f.price, f.incidents,
       (SELECT avg(i.rfd) FROM fact_income i WHERE i.neighborhood_id = f.neighborhood_id AND i.year_id = f.year_id)
           AS rfd
FROM fact_price_incidents f
JOIN dim_time t ON t.yearmonth = f.yearmonth
JOIN dim_place p ON p.neighborhood_id = f.neighborhood_id
