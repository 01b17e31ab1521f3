-- needs: star_candidates
SELECT t.table_name, count(c.table_name) AS offered, count(c.table_name) - count(c.reason) AS loaded,
       count(c.reason) AS rejected
FROM (SELECT unnest(['years', 'tabletime', 'place', 'income', 'price_incidents']) AS table_name) t
LEFT JOIN star_candidates c ON c.table_name = t.table_name
GROUP BY t.table_name
