WITH everyone AS (
    SELECT NULL AS request_id, age, length_of_service, status_year
    FROM employee_years WHERE age IS NOT NULL AND length_of_service IS NOT NULL
    UNION ALL
    SELECT DISTINCT request_id, age, length_of_service, status_year FROM profile_requests
), numbers AS (
    SELECT request_id, age AS z_age, length_of_service AS z_service, status_year AS z_year,
           coalesce(age >= 50 AND length_of_service >= 20, false)::INT AS z_retirement,
           coalesce(length_of_service = 25, false)::INT AS z_critical_year
    FROM everyone
)
SELECT request_id,
       (COLUMNS('z_.*') - avg(COLUMNS('z_.*')) FILTER (request_id IS NULL) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS('z_.*')) FILTER (request_id IS NULL) OVER (), 0), 1) AS "\0"
FROM numbers QUALIFY request_id IS NOT NULL
