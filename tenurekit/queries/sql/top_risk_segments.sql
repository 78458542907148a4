WITH rounded AS (
    SELECT *, CASE WHEN isfinite(probability) THEN round_even((probability * 100) * 100, 0) END AS hundredths
    FROM scored_staff
), risks AS (
    SELECT *, if(prediction = 1, 'high', 'low') AS risk_class, hundredths / 100 AS risk_pct,
           CASE WHEN hundredths IS NULL THEN 'unknown' WHEN hundredths >= 8000 THEN 'critical'
                WHEN hundredths >= 5000 THEN 'high' WHEN hundredths >= 2000 THEN 'medium' ELSE 'low' END AS risk_band
    FROM rounded
)
SELECT batch_id, dimension, segment, count(risk_pct) AS n_scored, avg(risk_pct) AS mean_risk_pct,
       row_number() OVER (
           PARTITION BY batch_id, dimension ORDER BY sum(hundredths) / count(hundredths) DESC NULLS LAST, segment
       )::INT AS rank_no
FROM (UNPIVOT risks ON department_name, job_title INTO NAME dimension VALUE segment)
GROUP BY batch_id, dimension, segment
QUALIFY rank_no <= 10
