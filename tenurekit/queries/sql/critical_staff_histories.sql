WITH urgent AS (
    SELECT employeeid, max(probability) AS top_probability
    FROM scored_staff WHERE isfinite(probability) GROUP BY employeeid HAVING top_probability > 0.8
)
SELECT record_no, employeeid, status_year, age, length_of_service, status, termreason_desc, top_probability
FROM employee_years JOIN urgent USING (employeeid)
