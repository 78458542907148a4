SELECT row_id, gender_full, business_unit, department_name, job_title,
       coalesce((SELECT display_label FROM value_labels WHERE field_name = 'gender_full' AND raw_value = gender_full),
                gender_full) AS gender_label,
       coalesce((SELECT display_label FROM value_labels
                 WHERE field_name = 'business_unit' AND raw_value = business_unit),
                business_unit) AS unit_label,
       coalesce((SELECT display_label FROM value_labels
                 WHERE field_name = 'department_name' AND raw_value = department_name),
                department_name) AS department_label,
       coalesce((SELECT display_label FROM value_labels WHERE field_name = 'job_title' AND raw_value = job_title),
                job_title) AS job_label
FROM scored_staff
