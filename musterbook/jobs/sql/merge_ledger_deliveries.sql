SELECT employee_id, contract_id, absence_date, line_no, entry_type, quantity,
    count(*) OVER same_day AS postings, max(loaded_at) OVER same_day AS last_loaded_at
FROM postings
WHERE absence_date IS NOT NULL
WINDOW same_day AS (PARTITION BY employee_id, contract_id, absence_date)
QUALIFY line_no = min(line_no) OVER same_day
