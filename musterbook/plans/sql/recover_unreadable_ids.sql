SELECT employee_name, setor, count(*) FILTER (employee_id = 0) AS row_count,
    count(DISTINCT employee_id) FILTER (employee_id <> 0) AS matches,
    CASE WHEN matches = 1 THEN max(employee_id) FILTER (employee_id <> 0) END
        AS suggested_employee_id
FROM clock
WHERE employee_name <> '' AND setor <> ''
GROUP BY employee_name, setor
HAVING row_count > 0
