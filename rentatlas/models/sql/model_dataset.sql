-- needs: formatted_listings, income_by_listing_year, floor_levels
SELECT d.* REPLACE (coalesce(d.exterior, false)::INT AS exterior, levels.floor_level AS floor)
FROM (
    SELECT DISTINCT l.*, i.population, i.rfd
    FROM formatted_listings l
    JOIN income_by_listing_year i USING (id_neighborhood, year)
) d
LEFT JOIN floor_levels levels ON levels.raw_floor = d.floor
