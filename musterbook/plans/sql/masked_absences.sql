WITH readable AS (SELECT text FROM numbers WHERE code IS NOT NULL),
sound_postings AS (
    SELECT * FROM postings WHERE numfunc IN (FROM readable) AND numvinc IN (FROM readable)
)
SELECT DISTINCT setor, matricula, vinculo, employee_name, employee_id, contract_id, occurrence,
    absence_date, missing_balance
FROM judged j
WHERE unexcused AND in_period AND posted AND (
    matricula IN (FROM readable) AND vinculo IN (FROM readable) AND EXISTS (
        FROM sound_postings p
        WHERE p.employee_id = j.employee_id AND p.contract_id = j.contract_id
            AND p.absence_date = j.absence_date)
) IS NOT TRUE
