WITH rates AS (
    SELECT region, date_trunc('month', absence_date)::DATE AS month_start, count(*) AS absence_days,
        count(*) FILTER (posted) AS posted_days, posted_days / absence_days AS posting_rate
    FROM (
        SELECT DISTINCT region, employee_id, contract_id, absence_date, posted
        FROM judged
        WHERE unexcused AND absence_date IS NOT NULL AND region IS NOT NULL
    )
    GROUP BY 1, 2
)
SELECT r.*, r.posting_rate - earlier.posting_rate AS rate_change
FROM rates r
LEFT JOIN rates earlier
    ON earlier.region = r.region AND earlier.month_start + INTERVAL 1 MONTH = r.month_start
