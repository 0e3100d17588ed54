WITH gaps AS (
    SELECT *,
        publish_time > lag(publish_time) OVER (PARTITION BY user_id ORDER BY publish_time) + INTERVAL 30 MINUTE AS opens
    FROM ${amounts}
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(publish_time) AS session_start, max(publish_time) AS session_end,
    count(*) AS events, sum(amount) AS v1_total
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY publish_time) AS session_no FROM gaps)
GROUP BY user_id, session_no
