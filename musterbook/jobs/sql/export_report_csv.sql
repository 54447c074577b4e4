SELECT nullif(section, '') AS section, kind, nullif(region, '') AS region,
    nullif(municipality, '') AS municipality, nullif(unit, '') AS unit,
    nullif(employee_name, '') AS employee_name, employee_id, contract_id, occurrence,
    strftime(absence_date, '%d/%m/%Y') AS absence_date,
    nullif(missing_balance, '') AS missing_balance, nullif(leave_type, '') AS leave_type
FROM report
