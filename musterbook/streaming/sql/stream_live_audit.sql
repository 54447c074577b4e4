SELECT employee_id, contract_id, absence_date, row_count, leave_line_no, leave_type
FROM unposted_days
