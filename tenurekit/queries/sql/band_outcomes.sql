WITH rounded AS (
    SELECT *, CASE WHEN isfinite(probability) THEN round_even((probability * 100) * 100, 0) END AS hundredths
    FROM scored_staff
), risks AS (
    SELECT *, if(prediction = 1, 'high', 'low') AS risk_class, hundredths / 100 AS risk_pct,
           CASE WHEN hundredths IS NULL THEN 'unknown' WHEN hundredths >= 8000 THEN 'critical'
                WHEN hundredths >= 5000 THEN 'high' WHEN hundredths >= 2000 THEN 'medium' ELSE 'low' END AS risk_band
    FROM rounded
), followed AS (
    SELECT status_year, risk_band,
           EXISTS (FROM employee_years e WHERE e.employeeid = r.employeeid AND e.status_year = r.status_year) AS known,
           EXISTS (FROM employee_years e WHERE e.employeeid = r.employeeid AND e.status_year = r.status_year
                                           AND e.status = 'TERMINATED') AS has_left
    FROM risks r WHERE status_year IS NOT NULL
)
SELECT status_year, risk_band, count(*) AS n, count(*) FILTER (known) AS n_known, count(*) FILTER (has_left) AS n_exits,
       100 * n_exits / nullif(n_known, 0) AS exit_pct
FROM followed GROUP BY status_year, risk_band
