SELECT employeeid, count(*) AS n_alerts, first(row_id ORDER BY scored_at, row_id) AS first_row_id,
       min(scored_at) AS first_alert_at, max(probability) AS top_probability, 3000::DOUBLE AS budget
FROM scored_staff WHERE employeeid IS NOT NULL AND isfinite(probability) AND probability >= 0.15 GROUP BY employeeid
