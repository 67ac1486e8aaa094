-- Company attributes per employee by clean email domain, else the default record.
WITH defaults AS (
    SELECT CAST(industry AS VARCHAR) AS industry, CAST(revenue AS VARCHAR) AS revenue,
           CAST(headcount AS VARCHAR) AS headcount FROM enrich_defaults
    UNION ALL
    SELECT 'Unknown', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM enrich_defaults)
),
domains AS (
    SELECT DISTINCT person_id,
           CASE WHEN regexp_full_match(lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
                THEN split_part(lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')), '@', 2) END AS company_domain
    FROM employees
)
SELECT d.person_id, d.company_domain,
       CASE WHEN a.domain IS NOT NULL THEN CAST(a.industry AS VARCHAR) ELSE (SELECT industry FROM defaults) END AS enrich_industry,
       CASE WHEN a.domain IS NOT NULL THEN CAST(a.revenue AS VARCHAR) ELSE (SELECT revenue FROM defaults) END AS enrich_revenue,
       CASE WHEN a.domain IS NOT NULL THEN CAST(a.headcount AS VARCHAR) ELSE (SELECT headcount FROM defaults) END AS enrich_headcount
FROM domains d LEFT JOIN domain_attributes a ON a.domain = d.company_domain
