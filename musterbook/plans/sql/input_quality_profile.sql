WITH profiled (table_name, column_name, reader) AS (VALUES
    ('attendance', 'matricula', 'code'),
    ('attendance', 'vinculo', 'code'),
    ('attendance', 'datafrequencia', 'day'),
    ('attendance', 'horaexecutada', 'minutes'),
    ('attendance', 'saldofaltante', 'minutes'),
    ('ledger', 'numfunc', 'code'),
    ('ledger', 'numvinc', 'code'),
    ('ledger', 'dtini', 'day'),
    ('ledger', 'quantidade', 'number'),
    ('leaves', 'func', 'code'),
    ('leaves', 'vinc', 'code'),
    ('leaves', 'datainicial', 'day'),
    ('leaves', 'datafinal', 'day')
),
cells (column_name, text, present) AS (
    SELECT 'matricula', matricula, true FROM attendance
    UNION ALL SELECT 'vinculo', vinculo, true FROM attendance
    UNION ALL SELECT 'datafrequencia', datafrequencia, true FROM attendance
    UNION ALL SELECT 'horaexecutada', horaexecutada, true FROM attendance
    UNION ALL SELECT 'saldofaltante', saldofaltante, true FROM attendance
    UNION ALL SELECT 'numfunc', numfunc, true FROM ledger
    UNION ALL SELECT 'numvinc', numvinc, true FROM ledger
    UNION ALL SELECT 'dtini', dtini, true FROM ledger
    UNION ALL SELECT 'quantidade', quantidade, true FROM ledger
    UNION ALL SELECT 'func', func, true FROM leaves
    UNION ALL SELECT 'vinc', vinc, true FROM leaves
    UNION ALL SELECT 'datainicial', datainicial, true FROM leaves
    UNION ALL SELECT 'datafinal', datafinal, true FROM leaves
),
readings AS (
    SELECT table_name, column_name, text, present,
        CASE reader WHEN 'code' THEN code::VARCHAR WHEN 'number' THEN (number + 0)::VARCHAR
            WHEN 'day' THEN day::VARCHAR ELSE minutes::VARCHAR END AS reading
    FROM profiled
    LEFT JOIN cells USING (column_name)
    LEFT JOIN numbers USING (text)
    LEFT JOIN days USING (text)
    LEFT JOIN durations USING (text)
)
SELECT table_name, column_name, count(present) AS row_count,
    count(present) FILTER (coalesce(text, '') = '') AS missing,
    count(*) FILTER (text <> '' AND reading IS NULL) AS unreadable,
    count(DISTINCT text) FILTER (reading IS NOT NULL) AS spellings,
    count(DISTINCT reading) AS distinct_values,
    coalesce(max(length(text)), 0)::INT AS max_length
FROM readings
GROUP BY table_name, column_name
