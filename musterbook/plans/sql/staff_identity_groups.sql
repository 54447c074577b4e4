WITH RECURSIVE staff AS (SELECT * FROM clock WHERE employee_id NOT IN (0, 999999)),
signed AS (
    SELECT DISTINCT nome, setor, employee_id
    FROM staff
    WHERE regexp_matches(nome, '[^\s\v\x{85}\pZ]') AND regexp_matches(setor, '[^\s\v\x{85}\pZ]')
),
links AS (
    SELECT DISTINCT a.employee_id AS a, b.employee_id AS b
    FROM signed a JOIN signed b USING (nome, setor)
),
reachable (employee_id, other) AS (
    SELECT DISTINCT employee_id, employee_id FROM staff
    UNION SELECT employee_id, b FROM reachable JOIN links ON a = other
),
people AS (
    SELECT employee_id, min(other) AS person_id, count(*) AS group_size
    FROM reachable
    GROUP BY employee_id
)
SELECT employee_id, person_id, group_size, unexcused_days
FROM people
JOIN (
    SELECT person_id, count(DISTINCT absence_date) FILTER (unexcused) AS unexcused_days
    FROM staff JOIN people USING (employee_id)
    GROUP BY person_id
) USING (person_id)
