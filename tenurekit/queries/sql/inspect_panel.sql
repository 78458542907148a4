SELECT status_year::VARCHAR AS period, count(*) AS n_rows, count(DISTINCT employeeid) AS n_employees
FROM employee_years GROUP BY status_year
UNION ALL
SELECT 'all', count(*), count(DISTINCT employeeid) FROM employee_years
