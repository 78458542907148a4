WITH labelled AS (
    SELECT *, (status IS NOT DISTINCT FROM 'TERMINATED') AS leaver FROM model_scores
)
SELECT model_name, split,
       count(*) FILTER (NOT leaver AND NOT prediction = 1) AS tn,
       count(*) FILTER (NOT leaver AND prediction = 1) AS fp,
       count(*) FILTER (leaver AND NOT prediction = 1) AS fn,
       count(*) FILTER (leaver AND prediction = 1) AS tp,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
       if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM labelled GROUP BY model_name, split
