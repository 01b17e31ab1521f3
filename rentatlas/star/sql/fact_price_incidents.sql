-- needs: price_candidates, dim_place
SELECT * FROM price_candidates WHERE neighborhood_id IN (SELECT neighborhood_id FROM dim_place)
