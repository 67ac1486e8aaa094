-- Plans that start while an earlier plan of the same company and plan type
-- still covers them: an earlier plan is open-ended or ends on or after the start.
WITH marked AS (
    SELECT company_ein, plan_type, carrier_name, start_date, end_date,
           MAX(end_date) OVER w AS covered_until,
           SUM(CASE WHEN end_date IS NULL THEN 1 ELSE 0 END) OVER w AS open_before
    FROM plans
    WINDOW w AS (PARTITION BY company_ein, plan_type
                 ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, carrier_name ASC NULLS LAST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT company_ein, plan_type, carrier_name, start_date, end_date,
       COALESCE(open_before, 0) > 0 AS earlier_open_ended, covered_until
FROM marked
WHERE COALESCE(open_before, 0) > 0 OR start_date <= covered_until
