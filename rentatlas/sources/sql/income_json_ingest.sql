WITH parsed AS (
    SELECT file_name, line_no, try_cast(line AS JSON) AS doc FROM income_lines WHERE line <> ''
), checked AS (
    SELECT *,
           json_extract(doc, '$.info[*]') AS entries,
           coalesce(
               json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.info'), 'NULL') IN ('ARRAY', 'NULL')
               AND len([e FOR e IN entries
                        IF coalesce(json_type(e), 'NULL') NOT IN ('OBJECT', 'NULL')
                        OR json_type(e, '$.year') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                        OR json_type(e, '$.pop') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                        OR json_type(e, '$.RFD') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')]) = 0,
               false) AS is_good
    FROM parsed
), flat AS (
    SELECT file_name, line_no, is_good, if(is_good, doc, NULL) AS doc, entries,
           unnest(if(is_good AND len(entries) > 0, range(1, len(entries) + 1), [0])) AS entry_no
    FROM checked
)
SELECT file_name, line_no, entry_no::INT AS entry_no,
       CASE WHEN NOT is_good THEN 'malformed' WHEN entry_no = 0 THEN 'no_entries' ELSE 'ok' END AS outcome,
       json_extract_string(doc, '$."neigh_name "') AS neigh_name,
       json_extract_string(doc, '$.district_name') AS district_name,
       json_extract_string(entries[entry_no], '$.year')::INT AS year,
       json_extract_string(entries[entry_no], '$.pop')::BIGINT AS population,
       json_extract_string(entries[entry_no], '$.RFD')::DOUBLE AS rfd
FROM flat
