-- needs: formatted_listings
SELECT DISTINCT year AS year_id FROM formatted_listings
