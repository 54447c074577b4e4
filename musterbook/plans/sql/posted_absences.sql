SELECT employee_id, contract_id, absence_date, line_no, entry_type, quantity
FROM postings
QUALIFY row_number() OVER (PARTITION BY employee_id, contract_id, absence_date ORDER BY line_no) = 1
