WITH top_cities AS (
    SELECT city_name FROM employee_years WHERE city_name IS NOT NULL
    GROUP BY city_name ORDER BY count(*) FILTER (status = 'TERMINATED') / count(*) DESC, city_name LIMIT 10
), records AS (
    SELECT * FROM employee_years JOIN top_cities USING (city_name) WHERE department_name IS NOT NULL
), grid AS (
    SELECT department_name, unnest((SELECT list(DISTINCT city_name) FROM records)) AS city_name
    FROM (SELECT DISTINCT department_name FROM records)
)
SELECT department_name, city_name, count(record_no) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / nullif(n, 0) AS rate_pct
FROM grid LEFT JOIN records USING (department_name, city_name) GROUP BY department_name, city_name
