-- needs: lookup_entries
WITH RECURSIVE reach(id, other) AS (
    SELECT _id, _id FROM lookup_entries
    UNION
    SELECT reach.id, b._id
    FROM reach
    JOIN lookup_entries a ON a._id = reach.other
    JOIN lookup_entries b ON b.raw_name = a.raw_name
), alias_groups AS (
    SELECT id AS id_neighborhood, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
), at_stake AS (
    SELECT group_id, count(*) AS n
    FROM (SELECT DISTINCT ne, group_id FROM rent_lookup JOIN alias_groups ON id_neighborhood = _id)
    JOIN listings ON neighborhood = ne
    GROUP BY group_id
)
SELECT id_neighborhood, group_id, group_size, coalesce(n, 0) AS group_listings
FROM alias_groups
LEFT JOIN at_stake USING (group_id)
