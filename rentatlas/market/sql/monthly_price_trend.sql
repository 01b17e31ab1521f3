-- needs: calendar_facts
SELECT f.neighborhood_id, f.year_id, f.month_numb, f.price,
       f.price / nullif(m.price, 0) AS month_ratio, f.price / nullif(y.price, 0) AS year_ratio,
       (SELECT avg(w.price) FROM calendar_facts w
        WHERE w.neighborhood_id = f.neighborhood_id AND w.period BETWEEN f.period - 2 AND f.period) AS moving_price
FROM calendar_facts f
LEFT JOIN calendar_facts m ON m.neighborhood_id = f.neighborhood_id AND m.period = f.period - 1
LEFT JOIN calendar_facts y ON y.neighborhood_id = f.neighborhood_id AND y.period = f.period - 12
