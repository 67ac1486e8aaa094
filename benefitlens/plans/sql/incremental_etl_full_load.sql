-- Clean, valid, distinct rows of one load of every row, as a first load without state, unioned over the sources.
WITH lookup_entries AS (
    SELECT pos, lower(regexp_replace(domain, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS domain, regexp_replace(company_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ein_text
    FROM domain_lookup
),
lookup_ranked AS (
    SELECT *, regexp_replace(ein_text, '[^0-9]', '', 'g') AS ein_digits,
           row_number() OVER (PARTITION BY domain ORDER BY pos DESC) AS recency
    FROM lookup_entries
),
lookup AS (
    SELECT domain, CASE WHEN ein_text = '' THEN NULL WHEN length(ein_digits) = 9 THEN substr(ein_digits, 1, 2) || '-' || substr(ein_digits, 3) ELSE ein_text END AS company_ein
    FROM lookup_ranked WHERE recency = 1
),
defaults AS (
    SELECT CAST(industry AS VARCHAR) AS industry, CAST(revenue AS VARCHAR) AS revenue,
           CAST(headcount AS VARCHAR) AS headcount FROM enrich_defaults
    UNION ALL
    SELECT 'Unknown', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM enrich_defaults)
),
emp_positioned AS (
    SELECT *, row_number() OVER () - 1 AS pos,
           CASE WHEN regexp_full_match(regexp_replace(start_date, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN to_timestamp(epoch(try_strptime(regexp_replace(start_date, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'))) WHEN regexp_full_match(regexp_replace(start_date, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN to_timestamp(epoch(try_strptime(regexp_replace(start_date, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'))) END AS event_time
    FROM employees
),
emp_kept AS (SELECT * FROM emp_positioned WHERE (NULL IS NULL OR epoch_us(event_time) > NULL)),
emp_stripped AS (
    SELECT person_id, full_name, title, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS e,
           regexp_replace(company_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ein_text, event_time AS start_date, notes, pos
    FROM emp_kept
),
emp_cleaned AS (
    SELECT person_id, full_name, title,
           CASE WHEN regexp_full_match(e, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN e END AS email,
           CASE WHEN ein_text = '' THEN NULL WHEN length(regexp_replace(ein_text, '[^0-9]', '', 'g')) = 9 THEN substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 1, 2) || '-' || substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 3) ELSE ein_text END AS own_ein, start_date, notes, pos
    FROM emp_stripped
),
emp_resolved AS (
    SELECT c.*, split_part(c.email, '@', 2) AS company_domain,
           COALESCE(c.own_ein, l.company_ein) AS company_ein
    FROM emp_cleaned c LEFT JOIN lookup l ON l.domain = split_part(c.email, '@', 2)
),
emp_valid AS (
    SELECT r.person_id, r.full_name, r.title, r.email, r.company_ein, r.start_date, r.notes,
           r.company_domain, r.pos,
           CASE WHEN a.domain IS NOT NULL THEN CAST(a.industry AS VARCHAR) ELSE (SELECT industry FROM defaults) END AS enrich_industry,
           CASE WHEN a.domain IS NOT NULL THEN CAST(a.revenue AS VARCHAR) ELSE (SELECT revenue FROM defaults) END AS enrich_revenue,
           CASE WHEN a.domain IS NOT NULL THEN CAST(a.headcount AS VARCHAR) ELSE (SELECT headcount FROM defaults) END AS enrich_headcount
    FROM emp_resolved r LEFT JOIN domain_attributes a ON a.domain = r.company_domain
    WHERE r.email IS NOT NULL AND r.company_ein IS NOT NULL
),
emp_out AS (
    SELECT person_id, full_name, title, email, company_ein, start_date, notes,
           'employees' AS __source__, CAST(MIN(pos) AS VARCHAR) AS __rowid__, company_domain,
           enrich_industry, enrich_revenue, enrich_headcount,
           CAST(NULL AS VARCHAR) AS plan_type, CAST(NULL AS VARCHAR) AS carrier_name,
           CAST(NULL AS DATE) AS end_date, CAST(NULL AS BIGINT) AS claim_id,
           CAST(NULL AS TIMESTAMPTZ) AS service_date, CAST(NULL AS DECIMAL(18,2)) AS amount,
           CAST(NULL AS VARCHAR) AS claim_type, CAST(NULL AS TIMESTAMPTZ) AS received_at
    FROM emp_valid
    GROUP BY person_id, full_name, title, email, company_ein, start_date, notes, company_domain,
             enrich_industry, enrich_revenue, enrich_headcount
),
plan_positioned AS (
    SELECT *, row_number() OVER () - 1 AS pos, to_timestamp(epoch(CAST(start_date AS TIMESTAMP))) AS event_time,
           regexp_replace(company_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ein_text
    FROM plans
),
plan_kept AS (SELECT * FROM plan_positioned WHERE (NULL IS NULL OR epoch_us(event_time) > NULL)),
plan_valid AS (
    SELECT CASE WHEN ein_text = '' THEN NULL WHEN length(regexp_replace(ein_text, '[^0-9]', '', 'g')) = 9 THEN substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 1, 2) || '-' || substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 3) ELSE ein_text END AS company_ein, plan_type, carrier_name,
           event_time AS start_date, end_date, pos
    FROM plan_kept
),
plan_out AS (
    SELECT CAST(NULL AS BIGINT) AS person_id, CAST(NULL AS VARCHAR) AS full_name,
           CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS email, company_ein,
           start_date, CAST(NULL AS VARCHAR) AS notes,
           'plans' AS __source__, CAST(MIN(pos) AS VARCHAR) AS __rowid__,
           CAST(NULL AS VARCHAR) AS company_domain,
           (SELECT industry FROM defaults) AS enrich_industry,
           (SELECT revenue FROM defaults) AS enrich_revenue,
           (SELECT headcount FROM defaults) AS enrich_headcount,
           plan_type, carrier_name, end_date, CAST(NULL AS BIGINT) AS claim_id,
           CAST(NULL AS TIMESTAMPTZ) AS service_date, CAST(NULL AS DECIMAL(18,2)) AS amount,
           CAST(NULL AS VARCHAR) AS claim_type, CAST(NULL AS TIMESTAMPTZ) AS received_at
    FROM plan_valid WHERE company_ein IS NOT NULL
    GROUP BY company_ein, plan_type, carrier_name, start_date, end_date
),
claim_positioned AS (
    SELECT *, row_number() OVER () - 1 AS pos, to_timestamp(epoch(CAST(service_date AS TIMESTAMP))) AS event_time,
           regexp_replace(company_ein, '^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ein_text
    FROM claims
),
claim_kept AS (SELECT * FROM claim_positioned WHERE (NULL IS NULL OR epoch_us(event_time) > NULL)),
claim_valid AS (
    SELECT claim_id, CASE WHEN ein_text = '' THEN NULL WHEN length(regexp_replace(ein_text, '[^0-9]', '', 'g')) = 9 THEN substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 1, 2) || '-' || substr(regexp_replace(ein_text, '[^0-9]', '', 'g'), 3) ELSE ein_text END AS company_ein, event_time AS service_date, amount,
           claim_type, received_at, pos
    FROM claim_kept
),
claim_out AS (
    SELECT CAST(NULL AS BIGINT) AS person_id, CAST(NULL AS VARCHAR) AS full_name,
           CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS email, company_ein,
           CAST(NULL AS TIMESTAMPTZ) AS start_date, CAST(NULL AS VARCHAR) AS notes,
           'claims' AS __source__, CAST(MIN(pos) AS VARCHAR) AS __rowid__,
           CAST(NULL AS VARCHAR) AS company_domain,
           (SELECT industry FROM defaults) AS enrich_industry,
           (SELECT revenue FROM defaults) AS enrich_revenue,
           (SELECT headcount FROM defaults) AS enrich_headcount,
           CAST(NULL AS VARCHAR) AS plan_type, CAST(NULL AS VARCHAR) AS carrier_name,
           CAST(NULL AS DATE) AS end_date, claim_id, service_date, amount, claim_type, received_at
    FROM claim_valid WHERE company_ein IS NOT NULL
    GROUP BY claim_id, company_ein, service_date, amount, claim_type, received_at
),
clean AS (
    SELECT * FROM emp_out UNION ALL SELECT * FROM plan_out UNION ALL SELECT * FROM claim_out
),
processed AS (
    SELECT 'employees' AS source, COUNT(*) AS processed_rows, MAX(event_time) AS new_high_water FROM emp_kept
    UNION ALL SELECT 'plans', COUNT(*), MAX(event_time) FROM plan_kept
    UNION ALL SELECT 'claims', COUNT(*), MAX(event_time) FROM claim_kept
),
inputs AS (
    SELECT 'employees' AS source, COUNT(*) AS input_rows, 'start_date' AS date_col FROM employees
    UNION ALL SELECT 'plans', COUNT(*), 'start_date' FROM plans
    UNION ALL SELECT 'claims', COUNT(*), 'service_date' FROM claims
)
SELECT * FROM clean
