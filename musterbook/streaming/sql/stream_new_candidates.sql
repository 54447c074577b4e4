SELECT DISTINCT setor, employee_name, employee_id, contract_id, occurrence, absence_date,
    missing_balance
FROM clock
WHERE unexcused AND in_period
