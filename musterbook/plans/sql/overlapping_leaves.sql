SELECT l.line_no, employee_id, contract_id, l.leave_type, l.start_date, l.end_date,
    count(*) AS overlap_count,
    count(*) FILTER (o.leave_type IS DISTINCT FROM l.leave_type) AS other_type_count
FROM valid_leaves l JOIN valid_leaves o USING (employee_id, contract_id)
WHERE o.line_no <> l.line_no AND o.start_date <= l.end_date AND l.start_date <= o.end_date
GROUP BY ALL
