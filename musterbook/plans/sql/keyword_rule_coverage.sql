WITH offices AS (
    SELECT setor, upper(setor) AS text, rule_no AS winner
    FROM attendance JOIN workplace_texts USING (setor)
    WHERE NOT is_school
)
SELECT rule_no, keyword, dre AS region,
    (SELECT count(*) FROM offices WHERE contains(text, keyword)) AS matched_rows,
    (SELECT count(*) FROM offices WHERE winner = rule_no) AS won_rows,
    (SELECT count(DISTINCT setor) FROM offices WHERE winner = rule_no) AS won_workplaces,
    (SELECT count(*) FROM offices
     WHERE winner IS NULL AND contains(strip_accents(text), strip_accents(keyword)))
         AS accent_misses
FROM region_rules
