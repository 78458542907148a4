WITH top_cities AS (
    SELECT city_name FROM employee_years WHERE city_name IS NOT NULL
    GROUP BY city_name ORDER BY count(*) FILTER (status = 'TERMINATED') / count(*) DESC, city_name LIMIT 10
)
SELECT record_no, employeeid, status_year, city_name, department_name, job_title, status
FROM employee_years JOIN top_cities USING (city_name)
