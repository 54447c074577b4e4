SELECT * EXCLUDE (leave_type) FROM report
