SELECT region, absence_date AS occurrence_date, count(*) AS row_count,
    count(*) FILTER (unexcused) AS unexcused_rows,
    coalesce(sum(missing_minutes) FILTER (unexcused), 0)::BIGINT AS missing_minutes,
    count(*) FILTER (loaded_at::DATE > absence_date + 1) AS late_rows
FROM judged
WHERE region IS NOT NULL AND absence_date IS NOT NULL
GROUP BY region, absence_date
