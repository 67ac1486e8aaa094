-- Company dimension from the loaded lookup: domain, EIN and a name without the last label.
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
)
SELECT domain, company_ein, regexp_replace(domain, '\.[^.]*$', '') AS company_name
FROM lookup WHERE company_ein IS NOT NULL
