WITH measures AS (
    SELECT 'age' AS column_name, age AS value, status FROM employee_years
    UNION ALL
    SELECT 'length_of_service', length_of_service, status FROM employee_years
), grouped AS (
    SELECT column_name, unnest(['all', 'status=' || status]) AS group_name, value
    FROM measures WHERE value IS NOT NULL
), boxes AS (
    SELECT column_name, group_name, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM grouped GROUP BY ALL
), placed AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM grouped JOIN boxes USING (column_name, group_name)
)
SELECT column_name, group_name, n, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM placed GROUP BY ALL
