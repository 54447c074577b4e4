WITH strays AS (
    SELECT * FROM postings
    ANTI JOIN (SELECT * FROM clock WHERE unexcused) USING (employee_id, contract_id, absence_date)
)
SELECT employee_id, d.contract_id, d.absence_date, line_no, s.contract_id AS posted_contract_id,
    (s.absence_date - d.absence_date)::INT AS day_offset
FROM unposted_days d JOIN strays s USING (employee_id)
WHERE abs(day_offset) <= CASE WHEN s.contract_id = d.contract_id THEN 3 ELSE 0 END
QUALIFY row_number() OVER (
    PARTITION BY employee_id, d.contract_id, d.absence_date ORDER BY abs(day_offset), line_no) = 1
