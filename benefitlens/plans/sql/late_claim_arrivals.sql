-- Claims received after the stored claims mark but dated on or before it, per EIN.
WITH mark AS (SELECT epoch_us(high_water) AS m FROM load_state WHERE source = 'claims'),
late AS (
    SELECT c.company_ein, c.amount, c.service_date,
           DATE '1970-01-01' + CAST(floor(epoch_us(c.received_at) / 86400000000) AS INTEGER) AS received_day
    FROM claims c, mark
    WHERE c.company_ein IS NOT NULL AND c.service_date IS NOT NULL
      AND CAST(c.service_date - DATE '1970-01-01' AS BIGINT) * 86400000000 <= mark.m
      AND epoch_us(c.received_at) > mark.m
)
SELECT company_ein,
       CAST(COUNT(*) AS BIGINT) AS late_claims,
       SUM(amount) AS late_amount,
       CAST(MAX(received_day - service_date) AS BIGINT) AS max_delay_days
FROM late
GROUP BY company_ein
