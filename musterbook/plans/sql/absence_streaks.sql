WITH absent AS (
    SELECT DISTINCT employee_id, contract_id, absence_date, posted, on_leave
    FROM judged
    WHERE unexcused AND isodow(absence_date) <= 5
),
marked AS (
    SELECT *,
        lag(absence_date) OVER (PARTITION BY employee_id, contract_id ORDER BY absence_date)
            IS DISTINCT FROM absence_date - CASE isodow(absence_date) WHEN 1 THEN 3 ELSE 1 END
                AS opens
    FROM absent
),
runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY employee_id, contract_id ORDER BY absence_date)
        AS run
    FROM marked
)
SELECT employee_id, contract_id, min(absence_date) AS first_day, max(absence_date) AS last_day,
    count(*) AS day_count, count(*) FILTER (posted) AS posted_days,
    count(*) FILTER (on_leave) AS leave_days
FROM runs
GROUP BY employee_id, contract_id, run
HAVING count(*) >= 3
