-- needs: document_words
WITH repeated_windows AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, words, unnest(generate_series(1, len(words) - 2)) AS start FROM document_words)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start], words[start + 1], words[start + 2]) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM repeated_windows)
    GROUP BY doc_id
), texts AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts
LEFT JOIN repeats USING (doc_id)
