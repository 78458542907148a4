WITH split AS (
    SELECT upload_id, line_no, line_text, line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           list_transform(
               regexp_extract_all(if(is_header, ltrim(line_text, chr(65279)), line_text) || ',',
                                  '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM upload_lines
), headers AS (
    SELECT upload_id, cells AS names,
           ['age', 'length_of_service', 'city_name', 'department_name', 'job_title', 'store_name', 'gender_full',
            'STATUS_YEAR', 'BUSINESS_UNIT'] AS required,
           list_filter(required, lambda name: NOT list_contains(cells, name)) AS missing
    FROM split WHERE is_header
), checked AS (
    SELECT upload_id, len(missing) = 0 AS complete, coalesce(array_to_string(missing, ','), '') AS missing_columns,
           count(*) FILTER (NOT is_header AND line_text <> '') AS n_lines
    FROM split JOIN headers USING (upload_id) GROUP BY upload_id, missing
)
SELECT * FROM checked
