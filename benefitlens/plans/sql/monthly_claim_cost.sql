-- Claim cost per company, claim type and service month, with reversals (negative amounts).
SELECT company_ein, claim_type, CAST(date_trunc('month', service_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS claims,
       SUM(amount) AS total_amount,
       CAST(COUNT(*) FILTER (WHERE amount < 0) AS BIGINT) AS reversals,
       SUM(amount) FILTER (WHERE amount < 0) AS reversed_amount
FROM claims
WHERE company_ein IS NOT NULL AND service_date IS NOT NULL AND amount IS NOT NULL
GROUP BY company_ein, claim_type, CAST(date_trunc('month', service_date) AS DATE)
