-- Exact claim total per company EIN (as stored) and service day.
SELECT company_ein, service_date, SUM(amount) AS daily_cost
FROM claims
WHERE company_ein IS NOT NULL AND service_date IS NOT NULL AND amount IS NOT NULL
GROUP BY company_ein, service_date
