WITH current_updates AS (
    SELECT * FROM panel_updates
    QUALIFY row_number() OVER (PARTITION BY employeeid, status_year ORDER BY changed_at DESC, update_id DESC) = 1
), current_panel AS (
    SELECT * FROM employee_years
    QUALIFY row_number() OVER (PARTITION BY employeeid, status_year ORDER BY record_no DESC) = 1
), merged AS (
    SELECT current_updates.*, if(record_no IS NULL, 'inserted', 'updated') AS merge_action
    FROM current_updates LEFT JOIN current_panel USING (employeeid, status_year)
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action FROM current_panel ANTI JOIN current_updates USING (employeeid, status_year)
)
SELECT employeeid, recorddate_key, birthdate_key, orighiredate_key, terminationdate_key, age, length_of_service,
       city_name, department_name, job_title, store_name, gender_short, gender_full, termreason_desc,
       termtype_desc, status_year, status, business_unit, merge_action
FROM merged
