-- Each distinct raw employee email with its clean lower-case address, or null.
WITH raw AS (SELECT DISTINCT email AS raw_email FROM employees WHERE email IS NOT NULL),
stripped AS (SELECT raw_email, lower(regexp_replace(raw_email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS e FROM raw)
SELECT raw_email, CASE WHEN regexp_full_match(e, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN e END AS clean_email
FROM stripped
