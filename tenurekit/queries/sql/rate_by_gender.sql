SELECT gender_full, count(*) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / n AS rate_pct
FROM employee_years WHERE gender_full IS NOT NULL GROUP BY gender_full
