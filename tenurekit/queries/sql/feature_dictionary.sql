WITH records AS (
    SELECT * REPLACE (store_name::VARCHAR AS store_name)
    FROM employee_years WHERE age IS NOT NULL AND length_of_service IS NOT NULL
), features AS (
    SELECT source_column, NULL AS category, avg(value) AS center,
           if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM (UNPIVOT records ON age, length_of_service, status_year INTO NAME source_column VALUE value)
    GROUP BY source_column
    UNION ALL
    SELECT DISTINCT source_column, category, NULL, NULL
    FROM (UNPIVOT records ON city_name, department_name, job_title, business_unit, store_name
          INTO NAME source_column VALUE category)
), dictionary AS (
    SELECT *, concat_ws('_', source_column, category) AS feature_name,
           row_number() OVER (
               ORDER BY list_position(['age', 'length_of_service', 'status_year', 'city_name', 'department_name',
                                       'job_title', 'business_unit', 'store_name'], source_column),
                        if(source_column = 'store_name', try_cast(category AS BIGINT), 0), category
           )::INT - 1 AS feature_index
    FROM features
)
SELECT feature_index, feature_name, source_column, center, spread FROM dictionary
