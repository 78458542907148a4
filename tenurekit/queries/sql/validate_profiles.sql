WITH checked AS (
    SELECT request_id, [
        if(age BETWEEN 18 AND 70, NULL, 'age'),
        if(length_of_service BETWEEN 0 AND 30, NULL, 'length_of_service'),
        if(city_name IN (SELECT city_name FROM employee_years), NULL, 'city_name'),
        if(department_name IN (SELECT department_name FROM employee_years), NULL, 'department_name'),
        if(if(department_name IN (SELECT department_name FROM employee_years),
              job_title IN (SELECT job_title FROM employee_years e WHERE e.department_name = r.department_name),
              job_title IN (SELECT job_title FROM employee_years)), NULL, 'job_title'),
        if(store_name IN (SELECT store_name FROM employee_years), NULL, 'store_name'),
        if(gender_full IN ('Female', 'Male'), NULL, 'gender_full'),
        if(status_year BETWEEN 2006 AND 2026, NULL, 'status_year'),
        if(business_unit IN (SELECT business_unit FROM employee_years), NULL, 'business_unit')
    ] AS failures
    FROM (SELECT DISTINCT * FROM profile_requests) r
)
SELECT request_id, list_count(failures) = 0 AS valid, list_count(failures)::INT AS n_violations,
       coalesce(list_aggregate(failures, 'string_agg', ','), '') AS violations
FROM checked
