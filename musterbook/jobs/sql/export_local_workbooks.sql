-- For a report that fits one workbook, and whose tab names can be mended by a number alone.
WITH groups AS (
    SELECT DISTINCT region, kind, regexp_replace(section, '[/\\?*:\[\]]', '_', 'g') AS wanted
    FROM report
), sheets AS (
    SELECT *, row_number() OVER (ORDER BY region, kind DESC) AS sheet_no,
        row_number() OVER (PARTITION BY lower(wanted) ORDER BY region, kind DESC)
            + (lower(wanted) IN ('', 'history'))::INT AS use_no,
        ' (' || use_no || ')' AS suffix
    FROM groups
)
SELECT 1 AS workbook_no, sheet_no::INT AS sheet_no,
    IF(use_no = 1, wanted, left(wanted, 31 - length(suffix)) || suffix) AS sheet_name,
    'DRE;MUNICIPIO;' || IF(kind = 'school', 'UNIDADE ESCOLAR', 'SETOR')
        || ';NOME;MATRICULA;VINCULO;MF;DATAFREQUENCIA;SALDOFALTANTE;Licença' AS headers,
    nullif(region, '') AS region, nullif(municipality, '') AS municipality,
    nullif(unit, '') AS unit, nullif(employee_name, '') AS employee_name,
    employee_id, contract_id, occurrence, absence_date,
    nullif(missing_balance, '') AS missing_balance, nullif(leave_type, '') AS leave_type
FROM report JOIN sheets USING (region, kind)
