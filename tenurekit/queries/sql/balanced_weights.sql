WITH labelled AS (SELECT record_no, (status IS NOT DISTINCT FROM 'TERMINATED')::INT AS target FROM employee_years)
SELECT *, count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
FROM labelled
