WITH RECURSIVE held AS (SELECT line_no, dre, unit_code FROM claims WHERE unit_code IS NOT NULL),
reachable (unit_code, other) AS (
    SELECT DISTINCT unit_code, unit_code FROM held
    UNION
    SELECT r.unit_code, b.unit_code
    FROM reachable r JOIN held a ON a.unit_code = r.other JOIN held b ON b.line_no = a.line_no
)
SELECT unit_code, min(other) AS group_code, count(*) AS group_size,
    (SELECT count(DISTINCT dre) FROM held JOIN reachable g ON held.unit_code = g.other
     WHERE g.unit_code = r.unit_code) AS group_regions,
    (SELECT count(*) FROM judged JOIN reachable g ON judged.unit_code = g.other
     WHERE g.unit_code = r.unit_code) AS group_rows
FROM reachable r
GROUP BY unit_code
