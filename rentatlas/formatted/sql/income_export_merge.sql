-- needs: income_json_ingest
SELECT neigh_name, district_name, year, population, rfd, file_name
FROM (
    SELECT neigh_name, district_name, entry.year AS year, entry.pop AS population, entry.rfd AS rfd, _id, position
    FROM (SELECT *, unnest(info) AS entry, generate_subscripts(info, 1) AS position FROM income_docs)
    UNION ALL BY NAME
    SELECT neigh_name, district_name, year, population, rfd, exported_at, file_name, line_no, entry_no
    FROM income_json_ingest
    JOIN income_lines USING (file_name, line_no)
    WHERE outcome = 'ok'
)
WHERE neigh_name IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY neigh_name, district_name, year
    ORDER BY exported_at DESC NULLS LAST, file_name DESC, line_no DESC, entry_no DESC, _id DESC, position DESC
) = 1
