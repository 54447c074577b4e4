WITH unplaced AS (
    SELECT setor, count(*) AS row_count,
        list_distinct([substr(upper(setor), i, 3) FOR i IN range(1, length(setor) - 1)]) AS own
    FROM judged
    WHERE reason IN ('bad_code', 'no_region')
    GROUP BY setor
),
candidates AS (
    SELECT line_no, lotacao AS unit_name, dre AS region,
        list_distinct([substr(upper(lotacao), i, 3) FOR i IN range(1, length(lotacao) - 1)])
            AS other
    FROM placement
    WHERE dre IS NOT NULL AND length(lotacao) >= 3
        AND tplotacao IS DISTINCT FROM 'PREFEITURA MUNICIPAL'
),
best AS (
    SELECT setor, line_no, unit_name, region,
        len(list_intersect(own, other)) / len(list_distinct(own || other)) AS similarity
    FROM unplaced JOIN candidates ON list_has_any(own, other)
    WHERE similarity >= 0.6::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY setor ORDER BY similarity DESC, line_no) = 1
)
SELECT setor, row_count, line_no, unit_name, region, similarity
FROM unplaced LEFT JOIN best USING (setor)
