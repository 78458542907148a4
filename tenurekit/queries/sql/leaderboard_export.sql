WITH tested AS (
    SELECT *, (status IS NOT DISTINCT FROM 'TERMINATED') AS leaver
    FROM model_scores
    WHERE split = 'test' AND isfinite(score)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM tested
), areas AS (
    SELECT model_name, count(*) FILTER (leaver) AS n_positive, count(*) FILTER (NOT leaver) AS n_negative,
           (avg(mid_rank) FILTER (leaver) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
    FROM ranked GROUP BY model_name
), sides AS (
    SELECT model_name, split, if(split = 'cv', fold, NULL) AS cv_fold, min(model_order) AS first_order,
           count(*) FILTER (NOT leaver AND NOT prediction = 1) AS tn,
           count(*) FILTER (NOT leaver AND prediction = 1) AS fp,
           count(*) FILTER (leaver AND NOT prediction = 1) AS fn,
           count(*) FILTER (leaver AND prediction = 1) AS tp,
           (tp + tn) / (tp + tn + fp + fn) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
           if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (SELECT *, (status IS NOT DISTINCT FROM 'TERMINATED') AS leaver FROM model_scores)
    GROUP BY model_name, split, cv_fold
), folds AS (
    SELECT model_name, min(first_order) AS model_order, avg(f1) FILTER (cv_fold IS NOT NULL) AS cv_f1_mean,
           stddev_pop(f1) FILTER (cv_fold IS NOT NULL) AS cv_f1_std,
           max(accuracy) FILTER (split = 'train') AS train_accuracy
    FROM sides GROUP BY model_name
), board AS (
    SELECT model_name, row_number() OVER (ORDER BY round(f1, 4) DESC, model_order, model_name)::INT AS f1_rank,
           train_accuracy, accuracy AS test_accuracy, "precision", recall, f1, auc AS roc_auc, cv_f1_mean, cv_f1_std,
           train_accuracy - accuracy AS overfit_gap
    FROM sides JOIN folds USING (model_name) LEFT JOIN areas USING (model_name) WHERE split = 'test'
)
SELECT * FROM board
