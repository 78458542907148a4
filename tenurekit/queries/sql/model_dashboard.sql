WITH files AS (
    SELECT run_id, string_split(comparison_csv, chr(10)) AS all_lines, string_split(all_lines[1], ',') AS names,
           list_filter(all_lines[2:], lambda line: line <> '') AS lines
    FROM run_reports
), models AS (
    SELECT run_id, names, generate_subscripts(lines, 1)::INT AS model_no, string_split(unnest(lines), ',') AS cells
    FROM files
), measures AS (
    SELECT run_id, model_no, nullif(cells[list_position(names, 'Model')], '') AS model_name,
           try_cast(cells[list_position(names, 'Train Accuracy')] AS DECIMAL(18, 12)) AS train,
           try_cast(cells[list_position(names, 'Test Accuracy')] AS DECIMAL(18, 12)) AS test,
           try_cast(cells[list_position(names, 'Recall')] AS DECIMAL(18, 12))::DOUBLE AS recall,
           try_cast(cells[list_position(names, 'F1-Score')] AS DECIMAL(18, 12))::DOUBLE AS f1
    FROM models
)
SELECT run_id, model_no, model_name, train::DOUBLE AS train_accuracy, test::DOUBLE AS test_accuracy, recall, f1,
       (train - test)::DOUBLE AS overfit_gap,
       row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC NULLS LAST, model_no)::INT AS f1_rank,
       row_number() OVER (PARTITION BY run_id ORDER BY train - test NULLS LAST, model_no)::INT AS overfit_rank
FROM measures
