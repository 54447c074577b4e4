-- A period opens on a start whose previous day no leave of the contract covers.
WITH openings AS (
    SELECT DISTINCT employee_id, contract_id, start_date AS period_start
    FROM valid_leaves l
    WHERE NOT EXISTS (
        SELECT 1 FROM valid_leaves o
        WHERE o.employee_id = l.employee_id AND o.contract_id = l.contract_id
            AND l.start_date - 1 BETWEEN o.start_date AND o.end_date)
),
assigned AS (
    SELECT * FROM valid_leaves JOIN openings USING (employee_id, contract_id)
    WHERE period_start <= start_date
    QUALIFY period_start = max(period_start) OVER (PARTITION BY line_no)
)
SELECT employee_id, contract_id, period_start, max(end_date) AS period_end,
    (max(end_date) - period_start + 1)::INT AS day_count, count(*) AS leave_count,
    arg_min_null(leave_type, line_no) AS leave_type
FROM assigned
GROUP BY employee_id, contract_id, period_start
