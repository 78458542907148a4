WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(
               CASE WHEN len(words) < 50 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), outcomes AS (
    SELECT *, filter_order[step] AS letter, contains(fails, filter_order[step]) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM judged, steps
), counts AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT gone AND NOT fails_here) AS kept,
           count(*) FILTER (NOT gone AND fails_here) AS removed,
           count(*) FILTER (gone AND fails_here) AS redundant,
           count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND fails_here AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails_here AND toxic) AS toxic_lost,
           letter
    FROM outcomes
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counts
