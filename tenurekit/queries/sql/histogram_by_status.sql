WITH measures AS (
    SELECT 'age' AS column_name, age AS value, status FROM employee_years
    UNION ALL
    SELECT 'length_of_service', length_of_service, status FROM employee_years
)
SELECT column_name, status, (floor(value / 5) * 5)::BIGINT AS bin_lo, count(*) AS n
FROM measures WHERE value IS NOT NULL AND status IS NOT NULL GROUP BY ALL
