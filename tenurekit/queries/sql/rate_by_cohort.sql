WITH cohorts (cohort_order, cohort, above, up_to) AS (
    VALUES (0, '0-2', -1, 2), (1, '3-5', 2, 5), (2, '6-15', 5, 15), (3, '16-24', 15, 24), (4, '25+', 24, 100)
)
SELECT cohort_order, cohort, count(record_no) AS n, count(*) FILTER (status = 'TERMINATED') AS n_exits,
       100 * n_exits / nullif(n, 0) AS rate_pct
FROM cohorts LEFT JOIN employee_years ON length_of_service > above AND length_of_service <= up_to
GROUP BY cohort_order, cohort
