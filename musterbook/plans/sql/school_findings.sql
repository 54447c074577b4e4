SELECT DISTINCT unit_code, unit, unit_name, region, municipality, employee_name, employee_id,
    contract_id, occurrence, absence_date, missing_balance
FROM unposted_rows
WHERE unit_code IS NOT NULL
