SELECT DISTINCT employee_id, contract_id, absence_date, absence_date + 30 AS due_date,
    posted_at::DATE AS posted_on
FROM judged
WHERE unexcused AND in_period AND coalesce(posted_on > due_date, true)
    AND due_date < (
        SELECT max(loaded_at)::DATE
        FROM (SELECT loaded_at FROM attendance UNION ALL SELECT loaded_at FROM ledger))
