SELECT 'attendance' AS source, 'bad_date' AS reason, datafrequencia AS raw_value,
    employee_id, contract_id, absence_date, NULL::BIGINT AS line_no
FROM clock
WHERE unexcused AND absence_date IS NULL
UNION ALL
SELECT 'attendance', reason, setor, employee_id, contract_id, absence_date, NULL
FROM unposted_rows
WHERE reason IS NOT NULL
UNION ALL
SELECT 'placement', 'bad_code', code_text, NULL, NULL, NULL, line_no
FROM audited_claims
WHERE unit_code IS NULL
