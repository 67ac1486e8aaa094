-- Valid, distinct, cleaned claims rows with lineage and the default enrichment.
WITH defaults AS (
    SELECT CAST(industry AS VARCHAR) AS industry, CAST(revenue AS VARCHAR) AS revenue,
           CAST(headcount AS VARCHAR) AS headcount FROM enrich_defaults
    UNION ALL
    SELECT 'Unknown', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM enrich_defaults)
),
positioned AS (SELECT *, regexp_replace(company_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ein_text, row_number() OVER () - 1 AS pos FROM claims),
cleaned AS (
    SELECT claim_id,
           CASE WHEN ein_text = '' THEN NULL WHEN length(regexp_replace(ein_text, '[^0-9]', '', 'g')) = 9 THEN substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 1, 2) || '-' || substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 3) ELSE ein_text END AS company_ein,
           service_date,
           amount,
           claim_type,
           received_at, pos
    FROM positioned
)
SELECT claim_id, company_ein, service_date, amount, claim_type, received_at,
       'claims' AS __source__, CAST(MIN(pos) AS VARCHAR) AS __rowid__,
       CAST(NULL AS VARCHAR) AS company_domain,
       (SELECT industry FROM defaults) AS enrich_industry,
       (SELECT revenue FROM defaults) AS enrich_revenue,
       (SELECT headcount FROM defaults) AS enrich_headcount
FROM cleaned
WHERE company_ein IS NOT NULL
GROUP BY claim_id, company_ein, service_date, amount, claim_type, received_at
