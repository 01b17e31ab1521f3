-- needs: formatted_listings
SELECT count(*) AS listings
FROM formatted_listings
WHERE id_neighborhood = 'NB138009' AND year = 2020 AND year::VARCHAR || month::VARCHAR IN ('20208')
