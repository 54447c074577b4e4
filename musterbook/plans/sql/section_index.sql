SELECT (row_number() OVER (ORDER BY region, kind = 'admin'))::INT AS section_no,
    region, kind, section, count(*) AS findings,
    count(*) OVER (PARTITION BY section) > 1 AS name_shared,
    (SELECT count(DISTINCT region) FROM report) AS total_regions,
    count(*) OVER () AS total_sections
FROM report
GROUP BY region, kind, section
