SELECT * EXCLUDE (terminationdate_key, termreason_desc, termtype_desc, status, gender_short),
       (status IS NOT DISTINCT FROM 'TERMINATED')::INT AS target
FROM employee_years
