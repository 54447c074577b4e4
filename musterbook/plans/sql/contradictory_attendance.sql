SELECT employee_id, contract_id, absence_date,
    count(*) FILTER (unexcused) AS unexcused_rows, count(*) FILTER (NOT unexcused) AS other_rows,
    count(DISTINCT export_name) AS exports,
    first(mf ORDER BY loaded_at DESC, mf) AS latest_occurrence
FROM clock
WHERE absence_date IS NOT NULL AND mf <> ''
GROUP BY employee_id, contract_id, absence_date
HAVING unexcused_rows > 0 AND other_rows > 0
