-- Every plan with the neighbouring plans' dates and carriers.
SELECT company_ein, plan_type, carrier_name, start_date, end_date,
       LAG(start_date) OVER w AS prev_start_date,
       LAG(end_date) OVER w AS prev_end_date,
       LAG(carrier_name) OVER w AS previous_carrier,
       LEAD(carrier_name) OVER w AS next_carrier
FROM plans
WINDOW w AS (PARTITION BY company_ein, plan_type
             ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, carrier_name ASC NULLS LAST)
