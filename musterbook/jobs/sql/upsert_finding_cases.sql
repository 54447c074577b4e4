WITH cases AS (
    SELECT employee_id, contract_id, absence_date, posted_at, min(loaded_at) AS first_seen_at,
        first_seen_at < DATE '2024-10-01' AND coalesce(posted_at >= DATE '2024-10-01', true)
            AS in_first_run
    FROM judged
    WHERE unexcused AND in_period
    GROUP BY employee_id, contract_id, absence_date, posted_at
)
SELECT employee_id, contract_id, absence_date,
    CASE
        WHEN posted_at IS NOT NULL THEN 'cleared'
        WHEN in_first_run THEN 'still_open'
        ELSE 'new'
    END AS status,
    first_seen_at, posted_at AS cleared_at
FROM cases
WHERE in_first_run OR posted_at IS NULL
