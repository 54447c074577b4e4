WITH daily AS (
    SELECT employee_id, contract_id, absence_date,
        CASE WHEN kind = 'school' THEN unit_code::VARCHAR ELSE upper(unit) END AS workplace
    FROM judged
    WHERE absence_date IS NOT NULL AND workplace <> ''
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, contract_id, absence_date ORDER BY loaded_at DESC, workplace) = 1
),
runs AS (
    SELECT employee_id, contract_id, workplace, min(absence_date) AS valid_from,
        count(*) AS days_seen
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY employee_id, contract_id ORDER BY absence_date)
            - row_number()
                OVER (PARTITION BY employee_id, contract_id, workplace ORDER BY absence_date)
                AS run
        FROM daily
    )
    GROUP BY employee_id, contract_id, workplace, run
)
SELECT employee_id, contract_id, valid_from,
    lead(valid_from) OVER (PARTITION BY employee_id, contract_id ORDER BY valid_from) - 1
        AS valid_to,
    workplace, days_seen
FROM runs
