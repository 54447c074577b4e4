SELECT employee_id, contract_id, absence_date, line_no, l.leave_type, start_date, end_date,
    (row_number() OVER (
        PARTITION BY employee_id, contract_id, absence_date ORDER BY line_no))::INT AS match_no
FROM unposted_days JOIN valid_leaves l USING (employee_id, contract_id)
WHERE absence_date BETWEEN start_date AND end_date
