-- Claims per EIN (as stored) that matches no listed company.
SELECT company_ein,
       CAST(COUNT(*) AS BIGINT) AS claims,
       SUM(amount) AS total_amount,
       MIN(service_date) AS first_service_date,
       MAX(service_date) AS last_service_date
FROM claims
WHERE company_ein IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM companies k WHERE k.company_ein = claims.company_ein)
GROUP BY company_ein
