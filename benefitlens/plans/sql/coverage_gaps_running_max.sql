-- Gaps measured from the latest end date of all earlier plans in the group.
WITH marked AS (
    SELECT company_ein, plan_type, start_date,
           MAX(end_date) OVER w AS covered_until,
           SUM(CASE WHEN end_date IS NULL THEN 1 ELSE 0 END) OVER w AS open_before
    FROM plans
    WINDOW w AS (PARTITION BY company_ein, plan_type
                 ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, carrier_name ASC NULLS LAST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT company_ein, plan_type,
       covered_until AS gap_start,
       start_date AS gap_end,
       CAST(start_date - covered_until AS BIGINT) AS gap_length_days
FROM marked
WHERE COALESCE(open_before, 0) = 0 AND covered_until IS NOT NULL
  AND start_date - covered_until > 7
