SELECT employee_id, contract_id, absence_date,
    (SELECT arg_min_null(l.leave_type, line_no) FROM valid_leaves l
     WHERE l.employee_id = d.employee_id AND l.contract_id = d.contract_id
        AND absence_date BETWEEN start_date AND end_date AND loaded_at < DATE '2024-10-01'
    ) AS old_leave_type,
    new_leave_type, findings
FROM (
    SELECT employee_id, contract_id, absence_date, leave_type AS new_leave_type,
        count(*) AS findings
    FROM report
    GROUP BY ALL
) d
WHERE old_leave_type IS DISTINCT FROM new_leave_type
