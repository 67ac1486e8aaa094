-- Each change of carrier between consecutive plans of one company and plan type.
WITH ordered AS (
    SELECT company_ein, plan_type, carrier_name, start_date,
           LAG(start_date) OVER w AS prev_start_date,
           LAG(end_date) OVER w AS prev_end_date,
           LAG(carrier_name) OVER w AS previous_carrier
    FROM plans
    WINDOW w AS (PARTITION BY company_ein, plan_type
                 ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, carrier_name ASC NULLS LAST)
)
SELECT company_ein, plan_type, start_date AS switch_date, previous_carrier AS from_carrier,
       carrier_name AS to_carrier, prev_end_date AS previous_end_date
FROM ordered
WHERE prev_start_date IS NOT NULL AND carrier_name IS DISTINCT FROM previous_carrier
