SELECT city_name, count(*) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / n AS rate_pct,
       row_number() OVER (ORDER BY rate_pct DESC, city_name)::INT AS rank_no
FROM employee_years WHERE city_name IS NOT NULL GROUP BY city_name HAVING n >= 30
QUALIFY rank_no <= 10
