SELECT employee_id, contract_id, absence_date, row_count, missing_minutes FROM unposted_days
