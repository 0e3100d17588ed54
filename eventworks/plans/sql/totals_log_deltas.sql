SELECT user_id, launch_id, batch_id, ts, v1_total,
    v1_total - lag(v1_total, 1, 0) OVER (PARTITION BY user_id, launch_id ORDER BY batch_id) AS delta
FROM (SELECT DISTINCT * FROM totals_log)
