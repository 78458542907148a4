WITH categories AS (
    UNPIVOT (
        SELECT city_name, department_name, job_title, business_unit, store_name::VARCHAR AS store_name
        FROM employee_years
    ) ON COLUMNS(*) INTO NAME column_name VALUE category
)
SELECT *, row_number() OVER (
           PARTITION BY column_name ORDER BY if(column_name = 'store_name', try_cast(category AS BIGINT), 0), category
       )::INT AS sort_no
FROM (SELECT DISTINCT * FROM categories)
