SELECT row_id, employeeid, coalesce(isfinite(probability) AND probability >= 0.15, false) AS alert,
       if(alert, 3000, 0)::DOUBLE AS budget, if(alert, 'retention_interview', 'routine_follow_up') AS next_step,
       if(prediction = 1, 'interview,career_plan,pay_review,flexible_work', '') AS actions
FROM scored_staff
