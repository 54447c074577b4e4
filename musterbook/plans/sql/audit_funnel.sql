SELECT export_name,
    CASE
        WHEN NOT unexcused THEN 'not_unexcused'
        WHEN absence_date IS NULL THEN 'bad_date'
        WHEN NOT in_period THEN 'outside_period'
        WHEN posted AND (employee_id = 0 OR contract_id = 0) THEN 'posted_as_id_0'
        WHEN posted THEN 'posted'
        WHEN reason IS NOT NULL THEN reason
        WHEN on_leave THEN 'on_leave'
        ELSE 'open'
    END AS outcome,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY export_name) AS share
FROM judged
GROUP BY 1, 2
