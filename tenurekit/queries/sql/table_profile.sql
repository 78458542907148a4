WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM employee_years) ON COLUMNS(*) INTO NAME column_name VALUE n_non_null
), described AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
           CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS data_type,
           (SELECT count(*) FROM employee_years) AS n_rows
    FROM (DESCRIBE employee_years)
)
SELECT column_name, column_no, data_type, n_rows, n_rows - n_non_null AS n_null, n_non_null,
       (sum(n_rows - n_non_null) OVER ())::BIGINT AS total_nulls
FROM described JOIN filled USING (column_name)
