SELECT section,
    (row_number() OVER (PARTITION BY section
        ORDER BY sha256(employee_id || '|' || contract_id || '|' || absence_date)))::INT AS draw_no,
    employee_id, contract_id, absence_date,
    count(*) OVER (PARTITION BY section) AS population,
    population / least(population, 25) AS weight
FROM (
    SELECT DISTINCT section, employee_id, contract_id, absence_date
    FROM report
    WHERE leave_type IS NULL
)
QUALIFY draw_no <= 25
