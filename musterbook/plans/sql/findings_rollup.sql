SELECT
    CASE WHEN grouping(region) = 1 THEN 'total' WHEN grouping(municipality) = 1 THEN 'region'
        WHEN grouping(unit) = 1 THEN 'municipality' ELSE 'unit' END AS level_name,
    region, municipality, unit, count(*) AS findings, count(leave_type) AS annotated,
    count(DISTINCT employee_id) AS employees, sum(coalesce(minutes, 0))::BIGINT AS missing_minutes
FROM report LEFT JOIN durations ON text = missing_balance
GROUP BY ROLLUP (region, municipality, unit)
HAVING count(*) > 0
