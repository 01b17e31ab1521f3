-- needs: listing_snapshots
WITH credible AS (
    SELECT * FROM listing_snapshots WHERE seen_on <= landed_at::DATE
), spans AS (
    SELECT first(k._id ORDER BY seen_on DESC, k._id DESC) FILTER (k._id IS NOT NULL) AS id_neighborhood,
           (max(seen_on) - min(seen_on))::INT AS days,
           (SELECT max(seen_on) FROM credible) - max(seen_on) >= 14 AS has_ended
    FROM credible l
    LEFT JOIN rent_lookup k ON k.ne IS NOT DISTINCT FROM l.neighborhood
    GROUP BY property_code
    HAVING count(k._id) > 0
), steps AS (
    SELECT id_neighborhood, days, count(*) AS ads, count(*) FILTER (has_ended) AS ended_ads,
           sum(count(*)) OVER (PARTITION BY id_neighborhood ORDER BY days DESC) AS at_risk
    FROM spans
    GROUP BY id_neighborhood, days
), curve AS (
    SELECT *, product(1 - ended_ads / at_risk) OVER (PARTITION BY id_neighborhood ORDER BY days) AS still_up FROM steps
)
SELECT id_neighborhood, sum(ads)::BIGINT AS ads, sum(ended_ads)::BIGINT AS ended_ads,
       min(days) FILTER (still_up <= 0.5 + 1e-9) AS median_days,
       coalesce(min(still_up) FILTER (days <= 30), 1) AS lasting_share
FROM curve
GROUP BY id_neighborhood
