WITH variables AS (
    UNPIVOT (
        SELECT record_no, age, length_of_service, status_year,
               coalesce(age >= 50 AND length_of_service >= 20, false)::INT AS is_retirement_eligible,
               coalesce(length_of_service = 25, false)::INT AS is_critical_year,
               (status IS NOT DISTINCT FROM 'TERMINATED')::INT AS target
        FROM employee_years
    ) ON COLUMNS(* EXCLUDE record_no) INTO NAME name VALUE value
)
SELECT a.name AS col_a, b.name AS col_b, count(*) AS n,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
FROM variables a JOIN variables b USING (record_no) GROUP BY a.name, b.name
