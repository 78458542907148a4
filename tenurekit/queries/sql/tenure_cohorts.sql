WITH cohorts (cohort_order, cohort, above, up_to) AS (
    VALUES (0, '0-2', -1, 2), (1, '3-5', 2, 5), (2, '6-15', 5, 15), (3, '16-24', 15, 24), (4, '25+', 24, 100)
)
SELECT record_no, length_of_service, cohort_order, cohort
FROM employee_years LEFT JOIN cohorts ON length_of_service > above AND length_of_service <= up_to
