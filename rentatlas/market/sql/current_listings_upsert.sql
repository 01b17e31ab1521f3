-- needs: listing_snapshots
SELECT property_code, min(seen_on) OVER (PARTITION BY property_code) AS first_seen, seen_on AS last_seen, price,
       neighborhood
FROM listing_snapshots
WHERE seen_on IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY property_code ORDER BY seen_on DESC, landed_at DESC, price DESC NULLS LAST, neighborhood NULLS LAST
) = 1
