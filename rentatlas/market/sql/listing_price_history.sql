-- needs: listing_snapshots
WITH daily AS (
    SELECT property_code, seen_on, max(price) AS price
    FROM listing_snapshots
    WHERE seen_on IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT property_code, price, min(seen_on) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY property_code ORDER BY seen_on)
                  - row_number() OVER (PARTITION BY property_code, price ORDER BY seen_on) AS run
        FROM daily
    )
    GROUP BY property_code, price, run
)
SELECT property_code, (row_number() OVER in_order)::INT AS version_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to, price, snapshots
FROM runs
WINDOW in_order AS (PARTITION BY property_code ORDER BY valid_from)
