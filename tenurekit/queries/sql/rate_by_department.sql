SELECT department_name, count(*) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / n AS rate_pct,
       row_number() OVER (ORDER BY rate_pct DESC, department_name)::INT AS rank_no
FROM employee_years WHERE department_name IS NOT NULL GROUP BY department_name
