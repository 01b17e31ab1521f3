-- needs: income_by_listing_year, dim_years, dim_place
SELECT year AS year_id, id_neighborhood AS neighborhood_id, rfd,
       CASE WHEN year IS NOT NULL AND year NOT IN (SELECT y.year_id FROM dim_years y) THEN 'no_year'
            WHEN id_neighborhood NOT IN (SELECT p.neighborhood_id FROM dim_place p) THEN 'no_place' END AS reason
FROM income_by_listing_year
