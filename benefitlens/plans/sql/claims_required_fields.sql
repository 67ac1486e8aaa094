-- Claims carrying a company EIN, a service date and an amount.
SELECT * FROM claims
WHERE company_ein IS NOT NULL AND service_date IS NOT NULL AND amount IS NOT NULL
