-- Rows of each source strictly newer than its stored mark, with position and parsed event time.
WITH marks AS (SELECT source, epoch_us(high_water) AS m FROM load_state),
employee_rows AS (
    SELECT row_number() OVER () - 1 AS pos,
           regexp_replace(start_date, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t
    FROM employees
),
parsed AS (
    SELECT 'employees' AS source, pos,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN to_timestamp(epoch(try_strptime(t, '%Y-%m-%d')))
                WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN to_timestamp(epoch(try_strptime(t, '%Y-%m-%d %H:%M:%S'))) END AS event_time
    FROM employee_rows
    UNION ALL
    SELECT 'plans', row_number() OVER () - 1, to_timestamp(epoch(CAST(start_date AS TIMESTAMP))) FROM plans
    UNION ALL
    SELECT 'claims', row_number() OVER () - 1, to_timestamp(epoch(CAST(service_date AS TIMESTAMP))) FROM claims
)
SELECT p.source, CAST(p.pos AS VARCHAR) AS row_id, p.event_time
FROM parsed p LEFT JOIN marks k ON k.source = p.source
WHERE k.m IS NULL OR epoch_us(p.event_time) > k.m
