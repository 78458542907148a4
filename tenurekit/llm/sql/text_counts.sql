-- Each document's word, symbol and repetition counts, and whether they fall below the quality floor.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 3)) AS start,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS phrase
    FROM texts
), repeated AS (
    SELECT row_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT start + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
