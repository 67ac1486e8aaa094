-- Continuous coverage spans per company and plan type, bridging breaks of up to 7 days.
WITH marked AS (
    SELECT company_ein, plan_type, carrier_name, start_date, end_date,
           MAX(end_date) OVER before AS covered_until,
           SUM(CASE WHEN end_date IS NULL THEN 1 ELSE 0 END) OVER before AS open_before,
           COUNT(*) OVER before AS earlier
    FROM plans
    WINDOW before AS (PARTITION BY company_ein, plan_type
                      ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, carrier_name ASC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
flagged AS (
    SELECT *,
           CASE WHEN earlier = 0 THEN 1
                WHEN COALESCE(open_before, 0) = 0 AND covered_until IS NOT NULL
                     AND start_date - covered_until > 7 THEN 1
                ELSE 0 END AS opens
    FROM marked
),
numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY company_ein, plan_type
                               ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST,
                                        carrier_name ASC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no
    FROM flagged
)
SELECT company_ein, plan_type,
       MIN(start_date) AS span_start,
       CASE WHEN COUNT(*) = COUNT(end_date) THEN MAX(end_date) END AS span_end,
       CAST(COUNT(*) AS BIGINT) AS plans
FROM numbered
GROUP BY company_ein, plan_type, span_no
