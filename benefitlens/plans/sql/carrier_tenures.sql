-- Unbroken runs of one carrier per company and plan type, in coverage order;
-- a null carrier is a carrier of its own.
WITH ordered AS (
    SELECT company_ein, plan_type, carrier_name, start_date, end_date,
           LAG(start_date) OVER w AS prev_start_date,
           LAG(carrier_name) OVER w AS previous_carrier,
           ROW_NUMBER() OVER w AS rn
    FROM plans
    WINDOW w AS (PARTITION BY company_ein, plan_type
                 ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, carrier_name ASC NULLS LAST)
),
flagged AS (
    SELECT *, CASE WHEN prev_start_date IS NULL OR carrier_name IS DISTINCT FROM previous_carrier
                   THEN 1 ELSE 0 END AS starts
    FROM ordered
),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY company_ein, plan_type ORDER BY rn
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tenure_no
    FROM flagged
)
SELECT company_ein, plan_type, max(carrier_name) AS carrier_name, min(start_date) AS tenure_start,
       CASE WHEN bool_or(end_date IS NULL) THEN NULL ELSE max(end_date) END AS tenure_end,
       count(*) AS plans
FROM numbered
GROUP BY company_ein, plan_type, tenure_no
