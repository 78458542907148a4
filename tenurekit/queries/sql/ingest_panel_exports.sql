WITH split AS (
    SELECT file_id, line_no, line_text, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           list_transform(
               regexp_extract_all(if(is_header, ltrim(line_text, chr(65279)), line_text) || ',',
                                  '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM export_lines
), headers AS (
    SELECT file_id, cells AS names
    FROM split WHERE is_header
), lines AS (
    SELECT *,
           list_transform(cells, lambda cell: if(cell IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, cell)) AS texts
    FROM split JOIN headers USING (file_id) WHERE NOT is_header AND line_text <> ''
), named AS (
    SELECT *,
           texts[list_position(names, 'EmployeeID')] AS employeeid,
           texts[list_position(names, 'recorddate_key')] AS recorddate_key,
           texts[list_position(names, 'birthdate_key')] AS birthdate_key,
           texts[list_position(names, 'orighiredate_key')] AS orighiredate_key,
           texts[list_position(names, 'terminationdate_key')] AS terminationdate_key,
           texts[list_position(names, 'age')] AS age,
           texts[list_position(names, 'length_of_service')] AS length_of_service,
           texts[list_position(names, 'city_name')] AS city_name,
           texts[list_position(names, 'department_name')] AS department_name,
           texts[list_position(names, 'job_title')] AS job_title,
           texts[list_position(names, 'store_name')] AS store_name,
           texts[list_position(names, 'gender_short')] AS gender_short,
           texts[list_position(names, 'gender_full')] AS gender_full,
           texts[list_position(names, 'termreason_desc')] AS termreason_desc,
           texts[list_position(names, 'termtype_desc')] AS termtype_desc,
           texts[list_position(names, 'STATUS_YEAR')] AS status_year,
           texts[list_position(names, 'STATUS')] AS status,
           texts[list_position(names, 'BUSINESS_UNIT')] AS business_unit
    FROM lines
), readable AS (
    SELECT * FROM named
    WHERE well_quoted AND len(cells) <= len(names)
      AND (employeeid IS NULL OR try_cast(regexp_extract(employeeid, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL)
      AND (age IS NULL OR try_cast(regexp_extract(age, '^[+-]?[0-9]+$') AS INT) IS NOT NULL)
      AND (length_of_service IS NULL OR try_cast(regexp_extract(length_of_service, '^[+-]?[0-9]+$') AS INT) IS NOT NULL)
      AND (store_name IS NULL OR try_cast(regexp_extract(store_name, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL)
      AND (status_year IS NULL OR try_cast(regexp_extract(status_year, '^[+-]?[0-9]+$') AS INT) IS NOT NULL)
)
SELECT file_id, line_no, readable.line_no IS NOT NULL AS accepted,
       employeeid::BIGINT AS employeeid, recorddate_key, birthdate_key, orighiredate_key,
       terminationdate_key, age::INT AS age, length_of_service::INT AS length_of_service, city_name,
       department_name, job_title, store_name::BIGINT AS store_name, gender_short, gender_full,
       termreason_desc, termtype_desc, status_year::INT AS status_year, status, business_unit
FROM lines LEFT JOIN readable USING (file_id, line_no)
