SELECT leave_date, leave_type, count(DISTINCT (employee_id, contract_id)) AS contracts,
    count(DISTINCT employee_id) AS employees
FROM (
    SELECT unnest(generate_series(DATE '2024-01-05', DATE '2024-12-20', INTERVAL 1 DAY))::DATE
        AS leave_date
)
JOIN valid_leaves ON leave_date BETWEEN start_date AND end_date
GROUP BY leave_date, leave_type
