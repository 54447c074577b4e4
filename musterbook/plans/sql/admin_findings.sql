SELECT DISTINCT region, keyword, unit, employee_name, employee_id, contract_id, occurrence,
    absence_date, missing_balance
FROM unposted_rows
WHERE kind = 'admin'
