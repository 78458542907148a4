SELECT business_unit, count(*) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / n AS rate_pct
FROM employee_years WHERE business_unit IS NOT NULL GROUP BY business_unit
