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
), lines AS (
    SELECT *,
           list_transform(cells, lambda cell: if(cell IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, cell)) AS texts
    FROM split JOIN headers USING (upload_id) WHERE NOT is_header AND line_text <> '' AND len(missing) = 0
), named AS (
    SELECT *,
           texts[list_position(names, 'age')] AS age,
           texts[list_position(names, 'length_of_service')] AS length_of_service,
           texts[list_position(names, 'city_name')] AS city_name,
           texts[list_position(names, 'department_name')] AS department_name,
           texts[list_position(names, 'job_title')] AS job_title,
           texts[list_position(names, 'store_name')] AS store_name,
           texts[list_position(names, 'gender_full')] AS gender_full,
           texts[list_position(names, 'STATUS_YEAR')] AS status_year,
           texts[list_position(names, 'BUSINESS_UNIT')] AS business_unit
    FROM lines
), readable AS (
    SELECT * FROM named
    WHERE well_quoted AND len(cells) <= len(names)
      AND (age IS NULL OR try_cast(regexp_extract(age, '^[+-]?[0-9]+$') AS INT) IS NOT NULL)
      AND (length_of_service IS NULL OR try_cast(regexp_extract(length_of_service, '^[+-]?[0-9]+$') AS INT) IS NOT NULL)
      AND (store_name IS NULL OR try_cast(regexp_extract(store_name, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL)
      AND (status_year IS NULL OR try_cast(regexp_extract(status_year, '^[+-]?[0-9]+$') AS INT) IS NOT NULL)
), with_extras AS (
    SELECT *, list_filter(range(1, len(names) + 1), lambda place:
               NOT list_contains(required, names[place]) OR list_position(names, names[place]) < place) AS others,
           list_select(names, others) AS extra_names,
           list_select(list_resize(texts, len(names)), others) AS extra_values
    FROM readable
)
SELECT upload_id, line_no, with_extras.line_no IS NOT NULL AS accepted,
       age::INT AS age, length_of_service::INT AS length_of_service, city_name, department_name,
       job_title, store_name::BIGINT AS store_name, gender_full, status_year::INT AS status_year,
       business_unit,
       extra_names, extra_values
FROM lines LEFT JOIN with_extras USING (upload_id, line_no)
