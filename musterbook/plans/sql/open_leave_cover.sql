SELECT employee_id, contract_id, absence_date, line_no, l.leave_type, start_date,
    (absence_date - start_date)::INT AS days_open
FROM unposted_days JOIN typed_leaves l USING (employee_id, contract_id)
WHERE NOT on_leave AND endless AND start_date <= absence_date
QUALIFY line_no = min(line_no) OVER (PARTITION BY employee_id, contract_id, absence_date)
