-- The default enrichment record.
WITH defaults AS (
    SELECT CAST(industry AS VARCHAR) AS industry, CAST(revenue AS VARCHAR) AS revenue,
           CAST(headcount AS VARCHAR) AS headcount FROM enrich_defaults
    UNION ALL
    SELECT 'Unknown', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM enrich_defaults)
)
SELECT industry, revenue, headcount FROM defaults
