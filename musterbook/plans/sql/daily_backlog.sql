WITH cases AS (
    SELECT min(loaded_at)::DATE AS opened_on,
        CASE WHEN posted THEN greatest(posted_at, min(loaded_at))::DATE END AS closed_on
    FROM judged
    WHERE unexcused AND in_period
    GROUP BY employee_id, contract_id, absence_date, posted, posted_at
)
SELECT report_date,
    count(*) FILTER (opened_on = report_date) AS opened,
    count(*) FILTER (closed_on = report_date) AS closed,
    count(opened_on) FILTER (closed_on IS NULL OR closed_on > report_date) AS backlog
FROM (
    SELECT unnest(generate_series(DATE '2024-01-05', DATE '2025-03-31', INTERVAL 1 DAY))::DATE
        AS report_date
)
LEFT JOIN cases ON opened_on <= report_date
GROUP BY report_date
