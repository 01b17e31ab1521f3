-- needs: source_names, lookup_entries
SELECT *, source_rows * (lookup_rows - 1) AS surplus_rows
FROM (
    SELECT lookup_name, raw_name, count(*) AS lookup_rows, count(DISTINCT _id) AS distinct_ids,
           (SELECT count(*) FROM source_names s
            WHERE s.source <> 'income' AND s.lookup_name = k.lookup_name
              AND s.raw_name IS NOT DISTINCT FROM k.raw_name) AS source_rows
    FROM lookup_entries k
    GROUP BY lookup_name, raw_name
    HAVING count(*) > 1
)
