SELECT
    user_id, launch_id, CAST(timezone('UTC', log.ts) AS DATE) AS day, max(batch_id) AS batch_id,
    arg_max(v1_total, batch_id) AS v1_total, arg_max(ts, batch_id) AS ts, count(DISTINCT batch_id) AS updates
FROM totals_log AS log
GROUP BY user_id, launch_id, day
