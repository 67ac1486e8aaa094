-- Valid, distinct, cleaned and enriched employees rows (first stored copy kept).
WITH lookup_entries AS (
    SELECT pos, lower(regexp_replace(domain, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS domain, regexp_replace(company_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ein_text
    FROM domain_lookup
),
lookup_ranked AS (
    SELECT *, regexp_replace(ein_text, '[^0-9]', '', 'g') AS ein_digits,
           row_number() OVER (PARTITION BY domain ORDER BY pos DESC) AS recency
    FROM lookup_entries
),
lookup AS (
    SELECT domain, CASE WHEN ein_text = '' THEN NULL WHEN length(ein_digits) = 9 THEN substr(ein_digits, 1, 2) || '-' || substr(ein_digits, 3) ELSE ein_text END AS company_ein
    FROM lookup_ranked WHERE recency = 1
),
defaults AS (
    SELECT CAST(industry AS VARCHAR) AS industry, CAST(revenue AS VARCHAR) AS revenue,
           CAST(headcount AS VARCHAR) AS headcount FROM enrich_defaults
    UNION ALL
    SELECT 'Unknown', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM enrich_defaults)
),
positioned AS (SELECT *, row_number() OVER () - 1 AS pos FROM employees),
stripped AS (
    SELECT person_id, full_name, title, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS e,
           regexp_replace(company_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ein_text, start_date, notes, pos
    FROM positioned
),
cleaned AS (
    SELECT person_id, full_name, title,
           CASE WHEN regexp_full_match(e, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN e END AS email,
           CASE WHEN ein_text = '' THEN NULL WHEN length(regexp_replace(ein_text, '[^0-9]', '', 'g')) = 9 THEN substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 1, 2) || '-' || substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 3) ELSE ein_text END AS own_ein,
           start_date, notes, pos
    FROM stripped
),
resolved AS (
    SELECT c.*, split_part(c.email, '@', 2) AS company_domain,
           COALESCE(c.own_ein, l.company_ein) AS company_ein
    FROM cleaned c LEFT JOIN lookup l ON l.domain = split_part(c.email, '@', 2)
),
enriched AS (
    SELECT r.*,
           CASE WHEN a.domain IS NOT NULL THEN CAST(a.industry AS VARCHAR) ELSE (SELECT industry FROM defaults) END AS enrich_industry,
           CASE WHEN a.domain IS NOT NULL THEN CAST(a.revenue AS VARCHAR) ELSE (SELECT revenue FROM defaults) END AS enrich_revenue,
           CASE WHEN a.domain IS NOT NULL THEN CAST(a.headcount AS VARCHAR) ELSE (SELECT headcount FROM defaults) END AS enrich_headcount
    FROM resolved r LEFT JOIN domain_attributes a ON a.domain = r.company_domain
)
SELECT person_id, full_name, title, email, company_ein, start_date, notes,
       'employees' AS __source__, CAST(MIN(pos) AS VARCHAR) AS __rowid__, company_domain,
       enrich_industry, enrich_revenue, enrich_headcount
FROM enriched
WHERE email IS NOT NULL AND company_ein IS NOT NULL
GROUP BY person_id, full_name, title, email, company_ein, start_date, notes, company_domain,
         enrich_industry, enrich_revenue, enrich_headcount
