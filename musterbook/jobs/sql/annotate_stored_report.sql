SELECT section, count(*) AS findings, count(leave_type) AS annotated,
    (SELECT count(leave_type) FROM report) AS total_annotated
FROM report
GROUP BY section
