SELECT employee_id, contract_id, date_trunc('month', absence_date)::DATE AS month_start,
    count(*) AS absence_days, list(known_at ORDER BY known_at)[5] AS reached_at
FROM (
    SELECT employee_id, contract_id, absence_date, min(loaded_at) AS known_at
    FROM clock
    WHERE unexcused AND absence_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY 1, 2, 3
HAVING count(*) >= 5
