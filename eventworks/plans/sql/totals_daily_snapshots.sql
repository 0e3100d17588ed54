WITH log AS (
    SELECT DISTINCT *, CAST(timezone('UTC', ts) AS DATE) AS logged_on FROM totals_log
), days AS (
    SELECT user_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT user_id, min(logged_on) AS first_day, max(max(logged_on)) OVER () AS last_day
        FROM log GROUP BY user_id)
)
SELECT user_id, day, sum(v1_total) AS v1_total, CAST(sum(updates) AS BIGINT) AS updates
FROM (
    SELECT user_id, day, launch_id, arg_max(v1_total, batch_id) AS v1_total,
        count(*) FILTER (logged_on = day) AS updates
    FROM days JOIN log USING (user_id)
    WHERE logged_on <= day
    GROUP BY user_id, day, launch_id
)
GROUP BY user_id, day
