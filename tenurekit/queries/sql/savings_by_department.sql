WITH tested AS (
    SELECT *, (status IS NOT DISTINCT FROM 'TERMINATED') AS leaver
    FROM model_scores
    WHERE split = 'test' AND isfinite(score)
)
SELECT model_name, department_name,
       count(*) FILTER (NOT leaver AND NOT score >= 0.15) AS tn,
       count(*) FILTER (NOT leaver AND score >= 0.15) AS fp,
       count(*) FILTER (leaver AND NOT score >= 0.15) AS fn,
       count(*) FILTER (leaver AND score >= 0.15) AS tp,
       (3000 * (tp + fp))::DOUBLE AS budget, (9000 * tp - 3000 * fp)::DOUBLE AS net_savings
FROM tested JOIN employee_years USING (record_no) WHERE department_name IS NOT NULL GROUP BY model_name, department_name
