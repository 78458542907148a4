WITH segments AS (
    UNPIVOT (
        SELECT status, business_unit, gender_full, department_name, city_name, job_title,
               length_of_service::VARCHAR AS length_of_service
        FROM employee_years
    ) ON COLUMNS(* EXCLUDE status) INTO NAME dimension VALUE segment
)
SELECT dimension, segment, count(*) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / n AS rate_pct
FROM segments GROUP BY dimension, segment
