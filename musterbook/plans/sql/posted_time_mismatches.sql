SELECT employee_id, contract_id, absence_date, line_no, amount AS posted_minutes, clock_minutes,
    amount - clock_minutes AS difference
FROM (
    SELECT * FROM postings
    QUALIFY line_no = min(line_no) OVER (PARTITION BY employee_id, contract_id, absence_date)
)
JOIN (
    SELECT employee_id, contract_id, absence_date, max(missing_minutes) AS clock_minutes
    FROM clock
    WHERE unexcused AND missing_minutes IS NOT NULL
    GROUP BY ALL
) USING (employee_id, contract_id, absence_date)
WHERE part_day AND amount IS DISTINCT FROM clock_minutes
