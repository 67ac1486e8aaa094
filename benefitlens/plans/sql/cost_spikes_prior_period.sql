-- Cost spikes judged against the preceding 90 calendar days.
WITH daily AS (
    SELECT company_ein, service_date, SUM(amount) AS daily_cost
    FROM claims
    WHERE company_ein IS NOT NULL AND service_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY company_ein, service_date
),
sums AS (
    SELECT d.company_ein, d.service_date,
           CAST(SUM(CASE WHEN p.service_date >= CAST(d.service_date - INTERVAL 89 DAY AS DATE)
                         THEN p.daily_cost END) AS DOUBLE) AS current_90d_cost,
           COALESCE(CAST(SUM(CASE WHEN p.service_date < CAST(d.service_date - INTERVAL 89 DAY AS DATE)
                                  THEN p.daily_cost END) AS DOUBLE), 0.0) AS prior_90d_cost
    FROM daily d
    JOIN daily p ON p.company_ein = d.company_ein
                AND p.service_date BETWEEN CAST(d.service_date - INTERVAL 179 DAY AS DATE) AND d.service_date
    GROUP BY d.company_ein, d.service_date
),
changes AS (
    SELECT *, CASE WHEN prior_90d_cost = 0 THEN NULL
                   ELSE (current_90d_cost - prior_90d_cost) / prior_90d_cost END AS pct_change
    FROM sums
)
SELECT c.company_name,
       CAST(x.service_date - INTERVAL 89 DAY AS DATE) AS window_start,
       x.service_date AS window_end,
       x.prior_90d_cost, x.current_90d_cost, x.pct_change
FROM changes x
JOIN companies c ON c.company_ein = x.company_ein
WHERE x.pct_change > 2
