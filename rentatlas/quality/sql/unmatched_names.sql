-- needs: source_names, lookup_entries
SELECT source, raw_name, count(*) AS lost_rows
FROM source_names s
ANTI JOIN lookup_entries k ON k.lookup_name = s.lookup_name AND k.raw_name IS NOT DISTINCT FROM s.raw_name
GROUP BY ALL
