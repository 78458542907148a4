WITH titles AS (
    SELECT department_name, job_title, min(record_no) AS first_seen
    FROM employee_years WHERE department_name IS NOT NULL GROUP BY ALL
)
SELECT department_name, count(job_title)::INT AS n_jobs,
       coalesce(list(job_title ORDER BY job_title) FILTER (job_title IS NOT NULL), []) AS job_titles,
       coalesce(list(job_title ORDER BY first_seen) FILTER (job_title IS NOT NULL), [])[1:3] AS first_three
FROM titles GROUP BY department_name
