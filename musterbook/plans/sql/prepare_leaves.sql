SELECT line_no, employee_id, contract_id, leave_type, start_date, end_date,
    CASE
        WHEN start_date IS NULL THEN 'bad_start'
        WHEN endless THEN 'open'
        WHEN end_date IS NULL THEN 'bad_end'
        WHEN start_date > end_date THEN 'reversed'
        ELSE 'valid'
    END AS status,
    CASE WHEN status = 'valid' THEN (end_date - start_date + 1)::INT END AS day_count
FROM typed_leaves
