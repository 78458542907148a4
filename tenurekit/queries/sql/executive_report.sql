-- A JSON value cast to text keeps its quotes or brackets, so only real numbers survive the second cast.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(summary_json) AND summary_json ~ '(?s)^\s*\{.*' THEN summary_json::JSON END AS doc
    FROM run_reports
)
SELECT run_id,
       if(json_type(doc, '$.best_model_name') = 'VARCHAR', doc ->> '$.best_model_name', 'Model') AS best_model_name,
       coalesce(try_cast((doc -> '$.cost_without_model')::VARCHAR AS DOUBLE), 0) AS cost_without_model,
       coalesce(try_cast((doc -> '$.cost_with_model')::VARCHAR AS DOUBLE), 0) AS cost_with_model,
       coalesce(try_cast((doc -> '$.net_savings')::VARCHAR AS DOUBLE), 0) AS net_savings,
       coalesce(try_cast((doc -> '$.optimal_threshold')::VARCHAR AS DOUBLE), 0.5) AS optimal_threshold,
       coalesce(try_cast((doc -> '$.optimal_cost_with_model')::VARCHAR AS DOUBLE), cost_with_model)
           AS optimal_cost_with_model,
       coalesce(try_cast((doc -> '$.optimal_net_savings')::VARCHAR AS DOUBLE), net_savings)
           AS optimal_net_savings,
       optimal_net_savings - net_savings AS extra_savings,
       coalesce(try_cast((doc -> '$.confusion_matrix.tn')::VARCHAR AS BIGINT), 0) AS tn,
       coalesce(try_cast((doc -> '$.confusion_matrix.fp')::VARCHAR AS BIGINT), 0) AS fp,
       coalesce(try_cast((doc -> '$.confusion_matrix.fn')::VARCHAR AS BIGINT), 0) AS fn,
       coalesce(try_cast((doc -> '$.confusion_matrix.tp')::VARCHAR AS BIGINT), 0) AS tp,
       coalesce(try_cast((doc -> '$.optimal_confusion_matrix.tn')::VARCHAR AS BIGINT), 0) AS optimal_tn,
       coalesce(try_cast((doc -> '$.optimal_confusion_matrix.fp')::VARCHAR AS BIGINT), 0) AS optimal_fp,
       coalesce(try_cast((doc -> '$.optimal_confusion_matrix.fn')::VARCHAR AS BIGINT), 0) AS optimal_fn,
       coalesce(try_cast((doc -> '$.optimal_confusion_matrix.tp')::VARCHAR AS BIGINT), 0) AS optimal_tp
FROM documents WHERE doc IS NOT NULL AND comparison_csv IS NOT NULL
