SELECT status, count(*) AS n, avg(age) AS mean_age, avg(length_of_service) AS mean_service
FROM employee_years WHERE status IS NOT NULL GROUP BY status
