-- One row per distinct employees row with its first stored position and number of copies.
WITH positioned AS (SELECT *, row_number() OVER () - 1 AS pos FROM employees)
SELECT person_id, full_name, title, email, company_ein, start_date, notes,
       CAST(MIN(pos) AS BIGINT) AS first_rowid, CAST(COUNT(*) AS BIGINT) AS copies
FROM positioned
GROUP BY person_id, full_name, title, email, company_ein, start_date, notes
