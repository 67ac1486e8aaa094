-- One row per distinct claims row with its number of copies.
SELECT claim_id, company_ein, service_date, amount, claim_type, received_at,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM claims
GROUP BY claim_id, company_ein, service_date, amount, claim_type, received_at
