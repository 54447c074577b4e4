-- The places of the four basic license names, found by reading each word with those after it.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), places AS (
    SELECT doc_id, start, CASE
        WHEN [word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text]
            = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN word = 'apache' AND lead(word) OVER text = 'license' THEN 'apache'
        WHEN word = 'cc' AND lead(word) OVER text = 'by' THEN 'cc-by'
        WHEN word = 'mit' AND lead(word) OVER text = 'license' THEN 'mit'
    END AS license
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY license IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
