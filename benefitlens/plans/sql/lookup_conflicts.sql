-- Normalised domains listed more than once in the raw lookup.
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
normalised AS (
    SELECT domain, pos, recency, CASE WHEN ein_text = '' THEN NULL WHEN length(ein_digits) = 9 THEN substr(ein_digits, 1, 2) || '-' || substr(ein_digits, 3) ELSE ein_text END AS ein FROM lookup_ranked
)
SELECT domain,
       CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(DISTINCT ein) AS BIGINT) AS distinct_eins,
       MAX(CASE WHEN recency = 1 THEN ein END) AS winning_ein,
       CAST(MIN(pos) AS BIGINT) AS first_pos,
       CAST(MAX(pos) AS BIGINT) AS last_pos
FROM normalised
GROUP BY domain
HAVING COUNT(*) >= 2
