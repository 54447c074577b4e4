WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
),
split AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
),
words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
phrases AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM words
),
repeats AS (
    SELECT row_no, place FROM phrases
    WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS place FROM repeats)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
