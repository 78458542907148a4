-- A JSON value cast to text keeps its quotes or brackets, so only real numbers survive the second cast.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(summary_json) AND summary_json ~ '(?s)^\s*\{.*' THEN summary_json::JSON END AS doc
    FROM run_reports
), named AS (
    SELECT *, if(json_type(doc, '$.best_model_name') = 'VARCHAR', doc ->> '$.best_model_name', NULL) AS best_model_name,
           list_filter(json_extract(doc, '$.metrics[*]'), lambda entry:
               json_type(entry, '$.Model') = 'VARCHAR' AND (entry ->> '$.Model') = best_model_name)[-1] AS winner
    FROM documents
)
SELECT run_id, doc IS NOT NULL AS readable, best_model_name,
       try_cast((doc -> '$.net_savings')::VARCHAR AS DOUBLE) AS net_savings,
       try_cast((doc -> '$.optimal_net_savings')::VARCHAR AS DOUBLE) AS optimal_net_savings,
       try_cast((doc -> '$.optimal_threshold')::VARCHAR AS DOUBLE) AS optimal_threshold,
       100 * try_cast((winner -> '$."Test Accuracy"')::VARCHAR AS DOUBLE) AS test_accuracy_pct
FROM named
