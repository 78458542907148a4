(SELECT 'head' AS side, * FROM employee_years ORDER BY record_no LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM employee_years ORDER BY record_no DESC LIMIT 5)
