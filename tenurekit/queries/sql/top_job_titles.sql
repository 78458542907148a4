SELECT job_title, count(*) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / n AS rate_pct,
       row_number() OVER (ORDER BY rate_pct DESC, job_title)::INT AS rank_no
FROM employee_years WHERE job_title IS NOT NULL GROUP BY job_title
QUALIFY rank_no <= 10
