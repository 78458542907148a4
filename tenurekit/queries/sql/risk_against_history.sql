WITH rounded AS (
    SELECT *, CASE WHEN isfinite(probability) THEN round_even((probability * 100) * 100, 0) END AS hundredths
    FROM scored_staff
), risks AS (
    SELECT *, if(prediction = 1, 'high', 'low') AS risk_class, hundredths / 100 AS risk_pct,
           CASE WHEN hundredths IS NULL THEN 'unknown' WHEN hundredths >= 8000 THEN 'critical'
                WHEN hundredths >= 5000 THEN 'high' WHEN hundredths >= 2000 THEN 'medium' ELSE 'low' END AS risk_band
    FROM rounded
), predicted AS (
    SELECT store_name, department_name, count(risk_pct) AS n_scored,
           avg(risk_pct) AS mean_risk_pct FROM risks GROUP BY ALL
), history AS (
    SELECT store_name, department_name, count(*) AS n_records,
           100 * count(*) FILTER (status = 'TERMINATED') / count(*) AS rate_pct
    FROM employee_years GROUP BY ALL
)
SELECT store_name, department_name, coalesce(n_records, 0) AS n_records, rate_pct,
       coalesce(n_scored, 0) AS n_scored, mean_risk_pct
FROM history FULL JOIN predicted USING (store_name, department_name)
WHERE store_name IS NOT NULL AND department_name IS NOT NULL
