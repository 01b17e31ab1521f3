-- needs: calendar_facts
SELECT f.neighborhood_id, count(f.price) AS pairs,
       if(pairs >= 3, nullif(corr(f.price, f.incidents), 'NaN'), NULL) AS correlation,
       count(f.price + m.incidents) AS lagged_pairs,
       if(lagged_pairs >= 3, nullif(corr(f.price, m.incidents), 'NaN'), NULL) AS lagged_correlation
FROM calendar_facts f
LEFT JOIN calendar_facts m ON m.neighborhood_id = f.neighborhood_id AND m.period = f.period - 1
GROUP BY f.neighborhood_id
