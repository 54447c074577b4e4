WITH recorded AS (
    SELECT employee_id, contract_id, absence_date, posted, on_leave, bool_or(unexcused) AS absent,
        max(missing_minutes) FILTER (unexcused) AS minutes
    FROM judged
    WHERE absence_date IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id, contract_id, date_trunc('month', absence_date)::DATE AS month_start,
    count(*) AS recorded_days,
    count(*) FILTER (absent) AS unexcused_days,
    count(*) FILTER (absent AND posted) AS posted_days,
    count(*) FILTER (absent AND NOT posted AND on_leave) AS leave_days,
    count(*) FILTER (absent AND NOT posted AND NOT on_leave) AS open_days,
    coalesce(sum(minutes) FILTER (absent AND NOT posted AND NOT on_leave), 0)::BIGINT
        AS open_minutes
FROM recorded
GROUP BY 1, 2, 3
