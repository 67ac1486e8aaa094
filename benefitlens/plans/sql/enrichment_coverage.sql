-- Per source: rows, rows with a domain, rows matched to attributes, rows given the defaults.
WITH domains AS (
    SELECT CASE WHEN regexp_full_match(lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
                THEN split_part(lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')), '@', 2) END AS company_domain
    FROM employees
),
employee_counts AS (
    SELECT 'employees' AS source, COUNT(*) AS rows, COUNT(d.company_domain) AS with_domain,
           COUNT(a.domain) AS matched
    FROM domains d LEFT JOIN domain_attributes a ON a.domain = d.company_domain
)
SELECT source, CAST(rows AS BIGINT) AS rows, CAST(with_domain AS BIGINT) AS with_domain,
       CAST(matched AS BIGINT) AS matched, CAST(rows - matched AS BIGINT) AS defaulted
FROM employee_counts
UNION ALL SELECT 'plans', COUNT(*), 0, 0, COUNT(*) FROM plans
UNION ALL SELECT 'claims', COUNT(*), 0, 0, COUNT(*) FROM claims
