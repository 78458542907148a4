WITH tested AS (
    SELECT *, (status IS NOT DISTINCT FROM 'TERMINATED') AS leaver
    FROM model_scores
    WHERE split = 'test' AND isfinite(score)
), sweep AS (
    SELECT model_name, step_no::INT AS step_no, step_no / 20 AS threshold,
           count(*) FILTER (NOT leaver AND NOT score >= step_no / 20) AS tn,
           count(*) FILTER (NOT leaver AND score >= step_no / 20) AS fp,
           count(*) FILTER (leaver AND NOT score >= step_no / 20) AS fn,
           count(*) FILTER (leaver AND score >= step_no / 20) AS tp,
           (3000 * fp + 6000 * tp + 15000 * fn)::DOUBLE AS cost, 15000 * (tp + fn) - cost AS savings
    FROM (SELECT *, unnest(range(1, 19)) AS step_no FROM tested) GROUP BY model_name, step_no
), own AS (
    SELECT model_name, 0.5::DOUBLE AS threshold,
           count(*) FILTER (NOT leaver AND NOT prediction = 1) AS tn,
           count(*) FILTER (NOT leaver AND prediction = 1) AS fp,
           count(*) FILTER (leaver AND NOT prediction = 1) AS fn,
           count(*) FILTER (leaver AND prediction = 1) AS tp,
           (9000 * tp - 3000 * fp)::DOUBLE AS savings
    FROM tested GROUP BY model_name
), swept AS (
    SELECT * FROM sweep QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY savings DESC, step_no) = 1
), best AS (
    SELECT * FROM (SELECT *, 0 AS step_no FROM own UNION ALL BY NAME SELECT * FROM swept)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY savings DESC, step_no) = 1
)
SELECT model_name, own.tn AS default_tn, own.fp AS default_fp, own.fn AS default_fn, own.tp AS default_tp,
       own.savings AS default_savings, swept.threshold AS sweep_threshold, best.threshold AS best_threshold,
       best.tn AS best_tn, best.fp AS best_fp, best.fn AS best_fn, best.tp AS best_tp, best.savings AS best_savings,
       best.savings - own.savings AS extra_savings
FROM own JOIN swept USING (model_name) JOIN best USING (model_name)
