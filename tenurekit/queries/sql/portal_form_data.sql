WITH offered AS (
    SELECT 'job_title' AS field_name, department_name AS for_department, job_title AS raw_value
    FROM employee_years WHERE department_name IS NOT NULL
    UNION SELECT 'city_name', NULL, city_name FROM employee_years
    UNION SELECT 'department_name', NULL, department_name FROM employee_years
    UNION SELECT 'business_unit', NULL, business_unit FROM employee_years
    UNION SELECT 'store_name', NULL, store_name::VARCHAR FROM employee_years
    UNION SELECT 'gender_full', NULL, unnest(['Female', 'Male'])
), numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY field_name
               ORDER BY for_department, CASE WHEN field_name = 'store_name' THEN raw_value::BIGINT END, raw_value
           )::INTEGER AS choice_no
    FROM offered WHERE raw_value IS NOT NULL
)
SELECT field_name, choice_no, for_department, raw_value,
       coalesce(CASE WHEN field_name NOT IN ('city_name', 'store_name') THEN display_label END, raw_value) AS display_label,
       choice_no = min(choice_no) OVER (PARTITION BY field_name, for_department) AS is_default
FROM numbered LEFT JOIN value_labels USING (field_name, raw_value)
