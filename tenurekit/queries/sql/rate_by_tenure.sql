SELECT length_of_service, count(*) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / n AS rate_pct
FROM employee_years WHERE length_of_service IS NOT NULL GROUP BY length_of_service
