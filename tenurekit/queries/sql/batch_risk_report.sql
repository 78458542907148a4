WITH rounded AS (
    SELECT *, CASE WHEN isfinite(probability) THEN round_even((probability * 100) * 100, 0) END AS hundredths
    FROM scored_staff
), risks AS (
    SELECT *, if(prediction = 1, 'high', 'low') AS risk_class, hundredths / 100 AS risk_pct,
           CASE WHEN hundredths IS NULL THEN 'unknown' WHEN hundredths >= 8000 THEN 'critical'
                WHEN hundredths >= 5000 THEN 'high' WHEN hundredths >= 2000 THEN 'medium' ELSE 'low' END AS risk_band
    FROM rounded
)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (prediction = 1) AS n_high, 100 * n_high / n_rows AS high_pct,
       avg(risk_pct) AS mean_risk_pct, (15000 * n_high)::DOUBLE AS exposure
FROM risks GROUP BY batch_id
