-- needs: formatted_listings
SELECT year::VARCHAR || month::VARCHAR AS yearmonth, month AS month_numb,
       CASE WHEN month BETWEEN 1 AND 12 THEN lower(strftime(make_date(2000, month, 1), '%b')) END AS month_name,
       year AS year_id,
       CASE WHEN row_number() OVER (PARTITION BY yearmonth ORDER BY month) > 1 THEN 'duplicate_key' END AS reason
FROM (SELECT DISTINCT year, month FROM formatted_listings)
