SELECT p.line_no, employee_id, contract_id, absence_date, entry_type, quantity,
    l.line_no AS leave_line_no, leave_type, l.loaded_at <= p.loaded_at AS leave_known
FROM postings p JOIN valid_leaves l USING (employee_id, contract_id)
WHERE absence_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY p.line_no ORDER BY l.line_no) = 1
