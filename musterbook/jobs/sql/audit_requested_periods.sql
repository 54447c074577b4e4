WITH requested AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(data_inicial, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(data_inicial, '%d/%m/%Y')::DATE END AS period_start,
        CASE WHEN regexp_full_match(data_final, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(data_final, '%d/%m/%Y')::DATE END AS period_end,
        CASE WHEN period_start IS NULL OR period_end IS NULL THEN 'malformed'
            WHEN period_start > period_end THEN 'reversed' ELSE 'done' END AS status
    FROM audit_requests
)
SELECT request_id, status, period_start, period_end,
    CASE WHEN status = 'done' THEN count(section) END AS findings,
    CASE WHEN status = 'done' THEN count(leave_type) END AS annotated,
    CASE WHEN status = 'done' THEN count(DISTINCT section) END AS sections
FROM requested LEFT JOIN findings_of_any_day ON absence_date BETWEEN period_start AND period_end
GROUP BY request_id, status, period_start, period_end
