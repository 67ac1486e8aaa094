-- Gaps of more than 7 days between consecutive plans of one company and plan type.
WITH ordered AS (
    SELECT company_ein, plan_type, carrier_name, start_date, end_date,
           LAG(start_date) OVER w AS prev_start_date,
           LAG(end_date) OVER w AS prev_end_date,
           LAG(carrier_name) OVER w AS previous_carrier,
           LEAD(carrier_name) OVER w AS next_carrier
    FROM plans
    WINDOW w AS (PARTITION BY company_ein, plan_type
                 ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, carrier_name ASC NULLS LAST)
)
SELECT c.company_name,
       o.prev_end_date AS gap_start,
       o.start_date AS gap_end,
       CAST(o.start_date - o.prev_end_date AS BIGINT) AS gap_length_days,
       o.previous_carrier,
       o.next_carrier
FROM ordered o
LEFT JOIN companies c ON c.company_ein = o.company_ein
WHERE o.prev_end_date IS NOT NULL AND o.start_date - o.prev_end_date > 7
ORDER BY o.company_ein, o.plan_type, o.prev_end_date, o.start_date, o.previous_carrier,
         o.carrier_name, o.next_carrier, o.prev_start_date
