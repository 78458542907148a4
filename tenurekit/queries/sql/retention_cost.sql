WITH labelled AS (
    SELECT *, (status IS NOT DISTINCT FROM 'TERMINATED') AS leaver FROM model_scores
)
SELECT model_name,
       count(*) FILTER (NOT leaver AND NOT prediction = 1) AS tn,
       count(*) FILTER (NOT leaver AND prediction = 1) AS fp,
       count(*) FILTER (leaver AND NOT prediction = 1) AS fn,
       count(*) FILTER (leaver AND prediction = 1) AS tp,
       (15000 * (tp + fn))::DOUBLE AS cost_without_model,
       (3000 * fp + 6000 * tp + 15000 * fn)::DOUBLE AS cost_with_model,
       (9000 * tp - 3000 * fp)::DOUBLE AS net_savings
FROM labelled WHERE split = 'test' GROUP BY model_name
