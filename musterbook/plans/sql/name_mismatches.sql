-- DuckDB measures edit distance in bytes, which agrees as long as folded names are ASCII.
WITH names AS (
    SELECT employee_id,
        trim(regexp_replace(upper(strip_accents(nome)), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS folded,
        count(*) AS uses
    FROM clock
    WHERE employee_id NOT IN (0, 999999) AND folded <> ''
    GROUP BY 1, 2
),
usual AS (
    SELECT * FROM names
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY uses DESC, folded) = 1
)
SELECT employee_id, names.folded AS other_name, usual.folded AS usual_name,
    names.uses AS other_rows, usual.uses AS usual_rows,
    levenshtein(names.folded, usual.folded)::INT AS edit_distance
FROM names JOIN usual USING (employee_id)
WHERE names.folded <> usual.folded
