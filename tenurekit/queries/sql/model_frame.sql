SELECT record_no, employeeid, age, length_of_service, city_name, department_name, job_title, store_name,
       gender_full, status_year, business_unit,
       coalesce(age >= 50 AND length_of_service >= 20, false)::INT AS is_retirement_eligible,
       coalesce(length_of_service = 25, false)::INT AS is_critical_year,
       (status IS NOT DISTINCT FROM 'TERMINATED')::INT AS target
FROM employee_years
