-- Employees whose stated EIN differs from the EIN their email domain maps to.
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
stripped AS (
    SELECT person_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS e, regexp_replace(company_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ein_text FROM employees
),
cleaned AS (
    SELECT person_id,
           CASE WHEN regexp_full_match(e, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN split_part(e, '@', 2) END AS domain,
           CASE WHEN ein_text = '' THEN NULL WHEN length(regexp_replace(ein_text, '[^0-9]', '', 'g')) = 9 THEN substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 1, 2) || '-' || substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 3) ELSE ein_text END AS stated_ein
    FROM stripped
)
SELECT DISTINCT c.person_id, c.domain, c.stated_ein, l.company_ein AS domain_ein
FROM cleaned c JOIN lookup l ON l.domain = c.domain
WHERE c.stated_ein IS NOT NULL AND l.company_ein IS NOT NULL AND c.stated_ein <> l.company_ein
