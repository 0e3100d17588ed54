SELECT
    user_id, coalesce(opening, 0) AS opening_total, coalesce(deliveries, 0) AS new_events,
    coalesce(opening, 0) + coalesce(added, 0) AS v1_total
FROM (SELECT user_id, sum(v1_total) AS opening FROM ${final_log_rows} GROUP BY user_id)
FULL JOIN (SELECT user_id, count(*) AS deliveries, sum(v1) AS added FROM ${usable_deliveries} GROUP BY user_id)
    USING (user_id)
