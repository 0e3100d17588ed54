SELECT user_id, batch_day, count(*) AS new_events,
    sum(sum(v1)) OVER (PARTITION BY user_id ORDER BY batch_day) AS v1_total
FROM (SELECT *, CAST(timezone('UTC', delivery_time) AS DATE) AS batch_day FROM ${usable_deliveries})
GROUP BY user_id, batch_day
