SELECT employee_id, contract_id, absence_date,
    first(line_no ORDER BY end_date DESC, line_no) FILTER (end_date < absence_date)
        AS previous_line_no,
    (min(absence_date - end_date) FILTER (end_date < absence_date))::INT AS days_since,
    first(line_no ORDER BY start_date, line_no) FILTER (start_date > absence_date) AS next_line_no,
    (min(start_date - absence_date) FILTER (start_date > absence_date))::INT AS days_until
FROM unposted_days LEFT JOIN valid_leaves USING (employee_id, contract_id)
WHERE NOT on_leave
GROUP BY employee_id, contract_id, absence_date
