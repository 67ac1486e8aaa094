-- Each distinct raw employee EIN with the roster's light cleanup.
WITH raw AS (SELECT DISTINCT company_ein AS raw_ein FROM employees WHERE company_ein IS NOT NULL)
SELECT raw_ein,
       NULLIF(regexp_replace(regexp_replace(raw_ein, '^[ \x{A0}]+|[ \x{A0}]+$', '', 'g'),
                             '[ \t\n\r\f]+', ''), '') AS squeezed
FROM raw
