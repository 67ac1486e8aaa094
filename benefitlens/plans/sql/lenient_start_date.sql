-- Each distinct raw employee start date text parsed to a UTC timestamp.
WITH raw AS (SELECT DISTINCT start_date AS raw_start_date FROM employees WHERE start_date IS NOT NULL),
stripped AS (SELECT raw_start_date, regexp_replace(raw_start_date, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM raw)
SELECT raw_start_date,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN to_timestamp(epoch(try_strptime(t, '%Y-%m-%d')))
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN to_timestamp(epoch(try_strptime(t, '%Y-%m-%d %H:%M:%S'))) END AS start_ts
FROM stripped
