-- needs: typed_reports
SELECT k.neighborhood_reconciled AS neighborhood, k._id AS id_neighborhood, t.district_code, t.district,
       t.neighborhood_code, t.year, t.month, t.month_name, t.incidents
FROM (
    SELECT district_code, district, neighborhood_code, neighborhood, year, month, month_name,
           coalesce(sum(n_incidents), 0)::BIGINT AS incidents
    FROM typed_reports
    GROUP BY ALL
) t
JOIN income_lookup k ON k.neighborhood IS NOT DISTINCT FROM t.neighborhood
