-- Each distinct raw employee email with its load domain and its roster domain.
WITH raw AS (SELECT DISTINCT email AS raw_email FROM employees WHERE email IS NOT NULL),
forms AS (
    SELECT raw_email,
           lower(regexp_replace(raw_email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS e,
           lower(regexp_replace(raw_email, '^[ \x{A0}]+|[ \x{A0}]+$', '', 'g')) AS r
    FROM raw
)
SELECT raw_email,
       CASE WHEN regexp_full_match(e, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN split_part(e, '@', 2) END AS etl_domain,
       CASE WHEN regexp_matches(r, '(?s).+@.+') THEN regexp_extract(r, '(?s)^[^@]*@(.*)$', 1) END AS roster_domain
FROM forms
