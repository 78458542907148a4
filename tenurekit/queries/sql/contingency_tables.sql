WITH pairs AS (
    SELECT 'business_unit' AS column_name, business_unit AS category, status FROM employee_years
    UNION ALL
    SELECT 'gender_full', gender_full, status FROM employee_years
), used AS (
    SELECT *, 1 AS one FROM pairs WHERE category IS NOT NULL AND status IS NOT NULL
), cells AS (
    SELECT column_name, category, status, count(one) AS n
    FROM (SELECT DISTINCT column_name, category FROM used)
    JOIN (SELECT DISTINCT column_name, status FROM used) USING (column_name)
    LEFT JOIN used USING (column_name, category, status)
    GROUP BY ALL
)
SELECT * FROM cells
