WITH work AS (
    SELECT employee_id, contract_id, absence_date, min(minutes) AS worked
    FROM unposted_rows LEFT JOIN durations ON text = horaexecutada
    GROUP BY ALL
), statuses AS (
    SELECT employee_id, contract_id, absence_date, missing_minutes, CASE
        WHEN employee_id IN (0, 999999) OR contract_id = 0 THEN 'unidentified'
        WHEN on_leave THEN 'on_leave'
        WHEN EXISTS (
            SELECT 1 FROM postings p
            WHERE p.employee_id = d.employee_id AND p.contract_id = d.contract_id
                AND NOT part_day AND quantity >= 2
                AND d.absence_date - p.absence_date BETWEEN 0 AND floor(quantity) - 1
        ) THEN 'in_span'
        WHEN worked = 0 THEN 'whole_day'
        WHEN worked > 0 AND missing_minutes > 0 THEN 'part_day'
        ELSE 'no_time'
    END AS status
    FROM unposted_days d JOIN work USING (employee_id, contract_id, absence_date)
)
SELECT employee_id, contract_id, absence_date, status,
    CASE status
        WHEN 'whole_day' THEN '8 - FALTA INJUSTIFICADA'
        WHEN 'part_day' THEN '34 - FALTA INJUSTIFICADA PROPORCIONAL'
    END AS frequencia,
    IF(frequencia IS NULL, NULL, strftime(absence_date, '%d/%m/%Y')) AS dtini,
    CASE status
        WHEN 'whole_day' THEN '1'
        WHEN 'part_day' THEN missing_minutes::TEXT
    END AS quantidade
FROM statuses
