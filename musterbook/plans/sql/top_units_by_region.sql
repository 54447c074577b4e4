SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, unit))::INT AS rank_no,
    unit, count(*) AS findings, count(DISTINCT employee_id) AS employees,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share
FROM report
WHERE leave_type IS NULL AND unit IS NOT NULL
GROUP BY region, unit
QUALIFY rank_no <= 10
