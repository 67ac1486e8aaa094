-- Each distinct raw EIN text of the feeds and the lookup, normalised to NN-NNNNNNN where possible.
WITH raw AS (
    SELECT company_ein AS raw_ein FROM employees WHERE company_ein IS NOT NULL
    UNION SELECT company_ein FROM plans WHERE company_ein IS NOT NULL
    UNION SELECT company_ein FROM claims WHERE company_ein IS NOT NULL
    UNION SELECT company_ein FROM domain_lookup WHERE company_ein IS NOT NULL
),
stripped AS (SELECT raw_ein, regexp_replace(raw_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t FROM raw),
digits AS (SELECT *, regexp_replace(t, '[^0-9]', '', 'g') AS d FROM stripped)
SELECT raw_ein, CASE WHEN t = '' THEN NULL WHEN length(d) = 9 THEN substr(d, 1, 2) || '-' || substr(d, 3) ELSE t END AS ein
FROM digits
