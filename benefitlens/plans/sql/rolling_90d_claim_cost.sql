-- Rolling 90-calendar-day claim cost at every company claim day (self-join form).
WITH daily AS (
    SELECT company_ein, service_date, SUM(amount) AS daily_cost
    FROM claims
    WHERE company_ein IS NOT NULL AND service_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY company_ein, service_date
)
SELECT d.company_ein,
       CAST(d.service_date - INTERVAL 89 DAY AS DATE) AS window_start,
       d.service_date AS window_end,
       CAST(SUM(p.daily_cost) AS DOUBLE) AS current_90d_cost
FROM daily d
JOIN daily p ON p.company_ein = d.company_ein
            AND p.service_date BETWEEN CAST(d.service_date - INTERVAL 89 DAY AS DATE) AND d.service_date
GROUP BY d.company_ein, d.service_date
