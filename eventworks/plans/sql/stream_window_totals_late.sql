SELECT
    window_start, user_id,
    count(*) FILTER (delivery_time < closes) AS on_time,
    count(*) FILTER (delivery_time >= closes AND delivery_time < expires) AS late,
    count(*) FILTER (delivery_time >= expires) AS dropped,
    coalesce(sum(v1) FILTER (delivery_time < expires), 0) AS v1_total
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, publish_time) AS window_start,
        window_start + INTERVAL 5 MINUTE AS closes, closes + INTERVAL 24 HOUR AS expires
    FROM ${usable_deliveries}
)
GROUP BY window_start, user_id
