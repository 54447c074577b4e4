SELECT line_no, employee_id, contract_id, absence_date, entry_type,
    CASE WHEN count(export_name) > 0 THEN 'other_occurrence' ELSE 'no_record' END AS reason
FROM postings LEFT JOIN clock USING (employee_id, contract_id, absence_date)
WHERE absence_date BETWEEN DATE '2024-01-05' AND DATE '2024-12-20'
GROUP BY line_no, employee_id, contract_id, absence_date, entry_type
HAVING count(*) FILTER (unexcused) = 0
