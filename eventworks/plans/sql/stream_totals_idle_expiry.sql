WITH gaps AS (
    SELECT *, lag(delivery_time) OVER (PARTITION BY user_id ORDER BY delivery_time, delivery_id) AS earlier
    FROM ${usable_deliveries}
), starts AS (
    SELECT user_id, max(delivery_time) AS since_time
    FROM gaps
    WHERE earlier IS NULL OR delivery_time > earlier + INTERVAL 24 HOUR
    GROUP BY user_id
)
SELECT user_id, since_time, max(delivery_time) AS last_time, count(*) AS events, sum(v1) AS v1_total
FROM gaps JOIN starts USING (user_id)
WHERE delivery_time >= since_time
GROUP BY user_id, since_time
