WITH counted AS (
    SELECT DISTINCT employee_id, contract_id, absence_date
    FROM judged
    WHERE unexcused AND absence_date IS NOT NULL AND NOT on_leave
),
stretches AS (
    SELECT employee_id, contract_id, d.absence_date, count(*) AS days_in_stretch
    FROM counted d JOIN counted earlier USING (employee_id, contract_id)
    WHERE d.absence_date - earlier.absence_date BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT employee_id, contract_id, count(*) AS total_days, max(days_in_stretch) AS peak_days,
    first(absence_date ORDER BY days_in_stretch DESC, absence_date) AS peak_end
FROM stretches
GROUP BY employee_id, contract_id
