SELECT line_no, employee_id, contract_id, leave_type, start_date, end_date
FROM typed_leaves
WHERE employee_id IN (SELECT employee_id FROM report)
