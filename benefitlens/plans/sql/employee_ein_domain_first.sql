-- Each employee's company EIN, the email domain's company first, then the squeezed row EIN.
WITH rows AS (
    SELECT DISTINCT person_id,
           CASE WHEN email IS NOT NULL
                 AND regexp_matches(lower(regexp_replace(email, '^[ \x{A0}]+|[ \x{A0}]+$', '', 'g')), '(?s).+@.+')
                THEN regexp_extract(lower(regexp_replace(email, '^[ \x{A0}]+|[ \x{A0}]+$', '', 'g')),
                                    '(?s)^[^@]*@(.*)$', 1) END AS domain,
           NULLIF(regexp_replace(regexp_replace(company_ein, '^[ \x{A0}]+|[ \x{A0}]+$', '', 'g'),
                                 '[ \t\n\r\f]+', ''), '') AS row_ein
    FROM employees
)
SELECT DISTINCT r.person_id, COALESCE(c.company_ein, r.row_ein) AS company_ein
FROM rows r LEFT JOIN companies c ON c.domain = r.domain
