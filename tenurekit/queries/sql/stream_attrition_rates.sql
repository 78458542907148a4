WITH current_updates AS (
    SELECT * FROM panel_updates
    QUALIFY row_number() OVER (PARTITION BY employeeid, status_year ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT status_year, department_name, count(*) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / n AS rate_pct
FROM current_updates WHERE department_name IS NOT NULL GROUP BY status_year, department_name
