-- needs: fact_price_incidents, dim_time
SELECT f.*, t.month_numb, f.year_id * 12 + t.month_numb AS period
FROM fact_price_incidents f
JOIN dim_time t USING (yearmonth)
WHERE t.month_numb BETWEEN 1 AND 12
