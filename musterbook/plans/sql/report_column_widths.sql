WITH cells AS (
    SELECT section,
        unnest(['kind', 'region', 'municipality', 'unit', 'employee_name', 'employee_id',
            'contract_id', 'occurrence', 'absence_date', 'missing_balance', 'leave_type'
        ]) AS column_name,
        unnest([kind, region, municipality, unit, employee_name, nullif(employee_id, 0)::VARCHAR,
            nullif(contract_id, 0)::VARCHAR, occurrence, absence_date::VARCHAR, missing_balance,
            leave_type
        ]) AS text
    FROM report
)
SELECT *, (max_length + 2) * 1.2::DOUBLE AS width
FROM (
    SELECT section, column_name, max(greatest(length(text), length(column_name)))::INT AS max_length
    FROM cells
    GROUP BY section, column_name
)
