SELECT batch_id, if(prediction = 1, 'high', 'low') AS risk_class, count(*) AS n,
       avg(age) AS mean_age, avg(length_of_service) AS mean_service
FROM scored_staff GROUP BY batch_id, risk_class
QUALIFY count(*) OVER (PARTITION BY batch_id) = 2
