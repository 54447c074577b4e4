SELECT setor, employee_name, employee_id, contract_id, occurrence, absence_date,
    minutes AS worked_minutes, missing_minutes, count(*) AS copies,
    min(loaded_at) AS first_loaded_at
FROM clock LEFT JOIN durations ON text = horaexecutada
GROUP BY ALL
