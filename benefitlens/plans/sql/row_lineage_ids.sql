-- Each employees row with its source name and stored position.
SELECT CAST(row_number() OVER () - 1 AS VARCHAR) AS __rowid__, 'employees' AS __source__, person_id
FROM employees
