WITH both_tables AS (
    SELECT NULL::DATE AS scored_month, * FROM employee_years WHERE age IS NOT NULL AND length_of_service IS NOT NULL
    UNION ALL BY NAME
    SELECT date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS scored_month, * FROM scored_staff
), cells AS (
    SELECT scored_month,
           unnest(['age', 'length_of_service', 'status_year', 'city_name', 'department_name', 'job_title',
                   'business_unit', 'store_name']) AS field_name,
           unnest([age::VARCHAR, length_of_service::VARCHAR, status_year::VARCHAR, city_name, department_name,
                   job_title, business_unit, store_name::VARCHAR]) AS value
    FROM both_tables
), counts AS (
    SELECT months.scored_month, field_name, value,
           field_name IN ('age', 'length_of_service', 'status_year') AS is_number,
           count(cells.scored_month) AS n, count(*) - count(cells.scored_month) AS base
    FROM (SELECT DISTINCT scored_month FROM cells WHERE scored_month IS NOT NULL) months
    JOIN cells ON coalesce(cells.scored_month, months.scored_month) = months.scored_month
    GROUP BY ALL
), shares AS (
    SELECT *, n / nullif(sum(n) OVER valued, 0) - base / nullif(sum(base) OVER valued, 0) AS excess
    FROM counts
    WINDOW valued AS (PARTITION BY scored_month, field_name, value IS NULL)
), cumulative AS (
    SELECT *, sum(excess) OVER (
               PARTITION BY scored_month, field_name, value IS NULL ORDER BY try_cast(value AS BIGINT)
           ) AS excess_so_far
    FROM shares
)
SELECT scored_month, field_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (value IS NOT NULL AND base = 0), 0)::BIGINT AS n_unseen,
       CASE WHEN is_number THEN max(abs(excess_so_far)) FILTER (value IS NOT NULL)
            ELSE sum(abs(excess)) FILTER (value IS NOT NULL) / 2 END AS distance
FROM cumulative
GROUP BY scored_month, field_name, is_number
