SELECT record_no, employeeid, status_year, age, length_of_service, status, termreason_desc
FROM employee_years WHERE employeeid = 1338
