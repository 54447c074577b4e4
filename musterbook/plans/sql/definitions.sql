WITH
-- Each readable text of the inputs with its reading.
numbers AS (
    SELECT text, TRY_CAST(trim(text, ' ') AS DOUBLE) AS number,
        TRY_CAST(trunc(TRY_CAST(trim(text, ' ') AS DECIMAL(38, 18))) AS BIGINT) AS code
    FROM (
        SELECT unnest([matricula, vinculo, split_part(setor, '-', 1)]) AS text FROM attendance
        UNION SELECT unnest([numfunc, numvinc, quantidade]) FROM ledger
        UNION SELECT unnest([func, vinc]) FROM leaves
        UNION SELECT unnest([codlotacao_seap, cod_lotacao]) FROM placement
    )
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
),
days AS (
    SELECT text,
        try_strptime(split_part(trim(text, ' '), ' ', 1), ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS day
    FROM (
        SELECT datafrequencia AS text FROM attendance
        UNION SELECT dtini FROM ledger
        UNION SELECT unnest([datainicial, datafinal]) FROM leaves
    )
    WHERE NOT contains(text, '0000') AND (
        regexp_full_match(text, ' *\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3])(:[0-5]\d){1,2})? *')
        OR regexp_full_match(text, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})? *'))
),
durations AS (
    SELECT text,
        TRY_CAST(split_part(text, ':', 1) AS INT) * 60 + TRY_CAST(split_part(text, ':', 2) AS INT)
            AS minutes
    FROM (SELECT horaexecutada AS text FROM attendance UNION SELECT saldofaltante FROM attendance)
    WHERE regexp_full_match(text, ' *\d\d?(:[0-5]\d){1,2} *')
),

-- The typed inputs.
clock AS (
    SELECT a.*, nome AS employee_name, mf AS occurrence, saldofaltante AS missing_balance,
        coalesce(e.code, 0) AS employee_id, coalesce(c.code, 0) AS contract_id,
        d.day AS absence_date, m.minutes AS missing_minutes,
        coalesce(contains(mf, 'INJUSTIFICADA'), false) AS unexcused,
        d.day BETWEEN DATE '2024-01-05' AND DATE '2024-12-20' AS in_period
    FROM attendance a
    LEFT JOIN numbers e ON e.text = matricula
    LEFT JOIN numbers c ON c.text = vinculo
    LEFT JOIN days d ON d.text = datafrequencia
    LEFT JOIN durations m ON m.text = saldofaltante
),
postings AS (
    SELECT line_no, loaded_at, frequencia AS entry_type, frequencia LIKE '34%' AS part_day,
        numfunc, numvinc, coalesce(e.code, 0) AS employee_id, coalesce(c.code, 0) AS contract_id,
        d.day AS absence_date, q.number AS amount,
        CASE WHEN frequencia LIKE '34%' THEN q.number / 60 ELSE q.number END AS quantity
    FROM ledger
    LEFT JOIN numbers e ON e.text = numfunc
    LEFT JOIN numbers c ON c.text = numvinc
    LEFT JOIN numbers q ON q.text = quantidade
    LEFT JOIN days d ON d.text = dtini
    WHERE frequencia IN ('8 - FALTA INJUSTIFICADA', '34 - FALTA INJUSTIFICADA PROPORCIONAL')
),
typed_leaves AS (
    SELECT line_no, loaded_at, tipo AS leave_type, coalesce(datafinal, '') = '' AS endless,
        coalesce(e.code, 0) AS employee_id, coalesce(c.code, 0) AS contract_id,
        s.day AS start_date, f.day AS end_date
    FROM leaves
    LEFT JOIN numbers e ON e.text = func
    LEFT JOIN numbers c ON c.text = vinc
    LEFT JOIN days s ON s.text = datainicial
    LEFT JOIN days f ON f.text = datafinal
),
valid_leaves AS (SELECT * FROM typed_leaves WHERE start_date <= end_date),

-- Workplaces.
claims AS (
    SELECT p.*, code AS unit_code
    FROM (
        SELECT *, 1 AS system, codlotacao_seap AS code_text FROM placement
        UNION ALL SELECT *, 2, cod_lotacao FROM placement
    ) p
    LEFT JOIN numbers ON text = code_text
),
audited_claims AS (SELECT * FROM claims WHERE tplotacao IS DISTINCT FROM 'PREFEITURA MUNICIPAL'),
lookup AS (
    SELECT unit_code, dre AS region, municipio AS municipality, lotacao AS unit_name, line_no,
        count(*) OVER (PARTITION BY unit_code) AS claims
    FROM audited_claims
    WHERE unit_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unit_code ORDER BY system, line_no) = 1
),
workplace_texts AS (
    SELECT setor, regexp_matches(setor, '^[0-9]') AS is_school,
        regexp_replace(setor, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS stripped,
        (SELECT min(rule_no) FROM region_rules WHERE contains(upper(setor), keyword)) AS rule_no
    FROM (SELECT DISTINCT setor FROM attendance)
),
workplaces AS (
    SELECT setor, 'school' AS kind, code AS unit_code, region, municipality, unit_name,
        CASE WHEN contains(setor, '-')
            THEN code || ' - ' || substr(setor, strpos(setor, '-') + 1) END AS unit,
        left(replace(region, 'DRE', 'ESCOLA'), 31) AS section,
        CASE WHEN code IS NULL THEN 'bad_code' WHEN region IS NULL THEN 'no_region' END AS reason
    FROM workplace_texts
    LEFT JOIN numbers ON text = split_part(setor, '-', 1)
    LEFT JOIN lookup ON lookup.unit_code = code
    WHERE is_school
    UNION ALL BY NAME
    SELECT setor, 'admin' AS kind, stripped AS unit, keyword,
        coalesce(dre, 'ORGAO CENTRAL') AS region,
        left(coalesce(dre, 'ORGAO CENTRAL'), 31) AS section
    FROM workplace_texts LEFT JOIN region_rules USING (rule_no)
    WHERE NOT is_school
    UNION ALL BY NAME
    SELECT setor, 'null_unit' AS reason FROM workplace_texts WHERE setor IS NULL
),

-- Every attendance row with all that the audit can say about it.
day_facts AS (
    SELECT d.*, l.leave_type
    FROM (
        SELECT *,
            (SELECT min(loaded_at) FROM postings p
             WHERE p.employee_id = d.employee_id AND p.contract_id = d.contract_id
                AND p.absence_date = d.absence_date) AS posted_at,
            (SELECT min(line_no) FROM valid_leaves l
             WHERE l.employee_id = d.employee_id AND l.contract_id = d.contract_id
                AND d.absence_date BETWEEN start_date AND end_date) AS leave_line_no
        FROM (SELECT DISTINCT employee_id, contract_id, absence_date FROM clock) d
    ) d
    LEFT JOIN valid_leaves l ON l.line_no = leave_line_no
),
judged AS (
    SELECT clock.*, w.* EXCLUDE (setor), posted_at, leave_line_no, leave_type,
        posted_at IS NOT NULL AS posted, leave_line_no IS NOT NULL AS on_leave
    FROM clock
    JOIN workplaces w ON w.setor IS NOT DISTINCT FROM clock.setor
    LEFT JOIN day_facts USING (employee_id, contract_id, absence_date)
),
unposted_rows AS (SELECT * FROM judged WHERE unexcused AND in_period AND NOT posted),
unposted_days AS (
    SELECT employee_id, contract_id, absence_date, leave_line_no, leave_type, on_leave,
        count(*) AS row_count, max(missing_minutes) AS missing_minutes
    FROM unposted_rows
    GROUP BY ALL
),
findings_of_any_day AS (
    SELECT DISTINCT section, kind, region, municipality, unit, employee_name, employee_id,
        contract_id, occurrence, absence_date, missing_balance, leave_type
    FROM judged
    WHERE unexcused AND NOT posted AND region IS NOT NULL
),
report AS (
    SELECT * FROM findings_of_any_day
    WHERE absence_date BETWEEN DATE '2024-01-05' AND DATE '2024-12-20'
)
