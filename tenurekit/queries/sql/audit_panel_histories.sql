WITH records AS (
    SELECT record_no, employeeid, status_year, status, age, length_of_service,
           row(*COLUMNS(* EXCLUDE (record_no))) AS content
    FROM employee_years
), year_ends AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY employeeid, status_year ORDER BY record_no DESC) = 1
), flags AS (
    SELECT own.record_no, own.employeeid, own.status_year,
           own.record_no > min(own.record_no) OVER (PARTITION BY own.content) AS is_copy,
           count(*) OVER (PARTITION BY own.content)
               < count(*) OVER (PARTITION BY own.employeeid, own.status_year) AS in_conflict,
           EXISTS (
               SELECT 1 FROM employee_years earlier
               WHERE earlier.employeeid = own.employeeid AND earlier.status_year < own.status_year
                 AND earlier.status = 'TERMINATED'
           ) AS after_exit,
           coalesce(own.status_year - before.status_year > 1, false) AS after_gap,
           coalesce(
               abs(own.age::BIGINT - before.age - own.status_year + before.status_year) > 1
               OR abs(own.length_of_service::BIGINT - before.length_of_service - own.status_year + before.status_year) > 1,
               false
           ) AS out_of_step
    FROM records own
    ASOF LEFT JOIN year_ends before ON own.employeeid = before.employeeid AND own.status_year > before.status_year
)
SELECT *, is_copy OR in_conflict OR after_exit OR after_gap OR out_of_step AS flagged FROM flags
