WITH cut AS (
    SELECT file_name, line_no,
           [nullif(CASE WHEN field LIKE '"%'
                        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                             || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields
    FROM incident_lines
    WHERE line_no > 1 AND line <> ''
), numbered AS (
    SELECT *,
           [try_cast(regexp_extract(field, '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INT)
            FOR field IN fields] AS numbers,
           CASE WHEN len(fields) <> 10 THEN 'field_count'
                WHEN numbers[7] IS NULL OR numbers[8] IS NULL THEN 'no_period'
                ELSE 'ok' END AS outcome
    FROM cut
), kept AS (
    SELECT *, if(outcome = 'ok', fields, NULL) AS f, if(outcome = 'ok', numbers, NULL) AS n FROM numbered
)
SELECT file_name, line_no, outcome, f[1] AS incident_code, f[2] AS incident_desc, f[3] AS district_code,
       f[4] AS district, f[5] AS neighborhood_code, f[6] AS neighborhood, n[7] AS year, n[8] AS month,
       f[9] AS month_name, n[10]::BIGINT AS n_incidents
FROM kept
