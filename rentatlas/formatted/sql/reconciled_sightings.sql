-- needs: dated_listings
SELECT l.district, k._id AS id_neighborhood, k.ne_re AS neighborhood, l.municipality AS city, l.bathrooms,
       l.distance, l.exterior, l.floor, l.latitude, l.longitude, l.price, l.price_by_area, l.property_type,
       l.rooms, l.size, l.status, l.year, l.month, l.property_code, l.folder, l.landed_at
FROM dated_listings l
JOIN rent_lookup k ON k.ne IS NOT DISTINCT FROM l.neighborhood
