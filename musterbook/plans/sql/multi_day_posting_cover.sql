SELECT employee_id, contract_id, d.absence_date, line_no, p.absence_date AS posting_date, quantity
FROM unposted_days d JOIN postings p USING (employee_id, contract_id)
WHERE NOT part_day AND quantity >= 2
    AND d.absence_date - p.absence_date BETWEEN 0 AND floor(quantity) - 1
QUALIFY line_no = min(line_no) OVER (PARTITION BY employee_id, contract_id, d.absence_date)
