SELECT
    user_id, max(launch_id) AS launch_id, arg_max(v1_total, launch_id) AS current_total,
    arg_max(ts, launch_id) AS updated_at, count(*) AS launches, sum(v1_total) AS lifetime_total
FROM ${final_log_rows}
GROUP BY user_id
